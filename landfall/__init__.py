"""Ingest relational tables, document collections, message topics and CSV files into a data lake with Spark."""

__version__ = "0.1.0"
