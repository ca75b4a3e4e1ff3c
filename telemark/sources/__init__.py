"""Telemetry readers with schema enforcement, and the Parquet store for job output."""
