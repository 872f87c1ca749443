"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the tables in ``schemas.TABLES`` as ``<name>.parquet`` and is treated as read-only.
Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and use a fixed run time for
reproducible results.
"""
