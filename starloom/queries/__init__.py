"""Predefined jobs and reports over an extract: a folder of Parquet tables of the sports warehouse.

Each takes ``(spark, folder)`` and returns a DataFrame. The folder is never modified. Jobs that
write data use a new lake in shared scratch space, layered over the extract's tables.
"""

from datetime import datetime

# Default load timestamp, fixed so that results are comparable across runs.
RUN_TIME = datetime(2026, 4, 1)
