"""Data sources. Each live system has a file-based counterpart with the same interface."""
