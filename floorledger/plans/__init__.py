"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Inputs are never modified. A query that writes tables creates its own warehouse in the shared directory
set by ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference.
"""
