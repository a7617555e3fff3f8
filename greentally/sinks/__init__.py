"""CSV, GeoJSON and Parquet sinks, and the data quality checks that gate publishing."""
