"""Read-only extracts, aggregates and data quality checks for auditing published metrics.

Each view runs one step of a job on the full table, such as a filter or a single check, and reuses
the job's own transformations. All views take `(spark, data_dir)`.
"""
