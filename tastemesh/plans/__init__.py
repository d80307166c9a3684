"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to choose the output
path, call the underlying job directly. Each ``<name>_sql`` module contains DuckDB SQL equivalents
of the queries in ``<name>``, which the tests use as reference implementations.
"""
