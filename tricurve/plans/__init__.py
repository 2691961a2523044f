"""Predefined jobs over the source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write files use a new directory under ``spark.checkpoint.dir``. Each ``<name>_sql`` module holds the
DuckDB reference queries for the jobs in ``<name>``; the tests compare their results.
"""
