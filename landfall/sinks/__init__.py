"""Data lake sinks, each with its own idempotency and failure recovery guarantees."""
