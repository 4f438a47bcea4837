"""Predefined jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Jobs that write output accept an ``out`` directory, defaulting to a new one in the shared workspace.
The ``*_sql`` modules hold equivalent DuckDB queries that the tests use to cross-check results.
"""
