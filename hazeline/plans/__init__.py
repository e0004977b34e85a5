"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that reads the directory's tables, calls the
library with standard settings and returns a DataFrame. Where a query can be expressed in plain SQL,
``sql/`` contains the equivalent DuckDB statement, and the tests compare the two results.
"""
