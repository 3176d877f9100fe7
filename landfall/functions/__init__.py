"""Column expressions for both batch and streaming queries."""
