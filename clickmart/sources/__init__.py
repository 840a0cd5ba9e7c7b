"""Sources and sinks: raw Parquet tables, CSV feeds and the warehouse layout."""
