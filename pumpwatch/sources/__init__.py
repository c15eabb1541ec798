"""Readers, declared schemas and ingest jobs for telemetry files, uploaded CSV cells and JSON requests."""
