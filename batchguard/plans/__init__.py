"""Predefined queries over a directory of feed tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that persist output write to
a new directory under the cluster's checkpoint directory. The ``*_sql`` modules provide DuckDB SQL
reference implementations of the deterministic queries, which the tests compare results against.
"""
