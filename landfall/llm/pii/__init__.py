"""Detect and redact personally identifiable information (PII).

`patterns` matches well-formed addresses and numbers, which are always redacted. `candidates` generates a much larger
set of possibly overlapping spans. `model` scores them with boosted trees and keeps those above a calibrated
threshold, and `redaction` applies the pipeline to a corpus.
"""
