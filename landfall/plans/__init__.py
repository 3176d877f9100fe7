"""Batch jobs that connect a source, operators and a sink. All are idempotent except the publishing jobs."""
