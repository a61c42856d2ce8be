"""Sources and sinks: topic records, Parquet tables, saved API responses, document tables."""
