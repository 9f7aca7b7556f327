"""Batch jobs that read from the data lake, apply operators and write the results."""
