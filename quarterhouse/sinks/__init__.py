"""Output sinks: Parquet tables, their catalog entries and alerts."""
