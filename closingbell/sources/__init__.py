"""Sources and sinks: stored tables, Parquet datasets, API response pages, the REST endpoint."""
