"""Storage I/O: raw CSV deliveries, Parquet tables, the processed-file ledger and the lake layout."""
