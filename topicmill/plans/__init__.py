"""Predefined queries over a directory of archive tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that write output, such
as a saved model, write under the session's scratch directory; the underlying jobs accept custom
output paths.

The ``*_sql`` modules contain reference implementations in DuckDB SQL, written directly from the
definition of each result. The tests compare the Spark queries against them.
"""
