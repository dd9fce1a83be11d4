"""File I/O: schema definitions, delimited text, and Parquet tables partitioned by day or bucketed by key."""
