"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new folder under ``spark.checkpoint.dir`` and return the stored output.
Queries that can be expressed in SQL have a matching DuckDB statement named ``<QUERY>_SQL``. It serves as an
independent reference implementation, and the tests compare the two results.
"""
