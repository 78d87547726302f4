"""Declared schemas, table readers, file scans, sinks and ingest jobs."""
