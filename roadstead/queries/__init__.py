"""Predefined queries over a dataset folder. Each query is a function taking `(spark, folder)`.

Jobs that write output use a new folder under `spark.checkpoint.dir` and return the stored result.
The `*_SQL` constant next to a query is its reference implementation in plain DuckDB SQL over the
same tables. It is not optimized for scale; the tests use it to validate the query's result.
"""
