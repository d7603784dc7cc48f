"""Batch jobs that read from a warehouse, apply operators and commit the results."""
