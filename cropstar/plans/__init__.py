"""Batch jobs that combine operators with validation, reporting and writes. All are safe to rerun."""
