"""Condition monitoring for pump fleets on Apache Spark.

Sensor readings keyed by pump and time are validated, cleaned, turned into
per-pump window features, profiled, modelled with Spark ML, scored in batch
and as streams, and reported on (rules, schedules, drift, audit).

Sub-packages:
    sources    readers, declared schemas and ingest jobs (files, uploads, JSON requests)
    functions  column-expression helpers (parsing, formatting, percentiles, PSI)
    operators  DataFrame -> DataFrame operators (cleaning, features, profiles, metrics, rules, drift)
    ml         Spark ML training, scoring, persistence and attribution
    streaming  Structured Streaming jobs (scoring, drift windows, feature state)
    plans      one job per report: reads the tables from a folder and composes operators
"""

__version__ = "0.1.0"
