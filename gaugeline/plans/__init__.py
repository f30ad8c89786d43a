"""Predefined queries over a dataset directory containing one ``<table>.parquet`` per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job leave the
dataset unmodified and write to a scratch directory under ``spark.checkpoint.dir``.

A ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare their results.
"""
