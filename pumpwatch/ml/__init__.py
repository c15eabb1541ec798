"""Spark ML training, evaluation, scoring, persistence and attribution."""
