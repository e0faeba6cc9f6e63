"""Reading the input tables: declared schemas, Parquet and CSV scans, views, JDBC."""
