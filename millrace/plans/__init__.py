"""Reports and batch jobs, one package per domain.

In each package, ``queries`` contains functions that take ``(spark, data_dir)`` and read a directory of
Parquet tables, ``jobs`` contains the source-to-sink entry points, and ``sql`` contains DuckDB
reference queries for the tests. The other modules operate on DataFrames.

Queries that also write tables accept an ``output_dir``, which defaults to a new scratch directory.
"""
