"""Structured Streaming jobs: request scoring, windowed drift, per-pump feature state."""
