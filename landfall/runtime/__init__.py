"""What every job needs around its DataFrames: a session, shared storage and failure reporting."""
