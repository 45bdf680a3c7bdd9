"""Predefined queries over a dataset directory.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and leave the dataset unchanged. Queries that can be expressed in SQL
have a matching ``*_SQL`` constant in DuckDB's dialect, and the tests verify that both return the same result.
"""
