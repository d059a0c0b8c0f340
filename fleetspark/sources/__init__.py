"""Table sources and sinks: parquet tables, landed CSV files, stored tables."""
