"""Built-in queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A dataset directory contains one ``<name>.parquet`` per table. Queries that write files use the
session's checkpoint directory. Where a query can be expressed in plain SQL, an adjacent constant
holds the DuckDB reference SQL, and the tests check that both return the same result.
"""
