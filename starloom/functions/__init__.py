"""Column expressions for casts, timestamps, surrogate keys, file names and CSV parsing."""
