"""Spark jobs, grouped by domain.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write output also
take `out_dir`, which defaults to a new directory in shared storage. Constants and bounds are
keyword arguments. Each domain's `sql` module provides DuckDB reference queries for the tests.
"""
