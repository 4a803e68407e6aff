"""Sources and sinks: parquet tables, raw CSV exports, the keyed swipe store."""
