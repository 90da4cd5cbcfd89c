"""Predefined jobs that run against a directory of input tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. The data directory is
read-only: a job that writes tables gets its own scratch warehouse in the shared directory.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, used as a reference in tests.
"""
