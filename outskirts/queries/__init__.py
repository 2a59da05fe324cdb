"""Predefined report queries over a directory of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
files use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL,
the equivalent DuckDB statement follows it as a ``*_SQL`` constant and the tests compare their results.
"""
