"""Sources and sinks: landing archives, result CSV files and Parquet storage."""
