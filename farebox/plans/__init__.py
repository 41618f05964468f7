"""Batch jobs and reports, one module per subject area.

Each module first defines the job itself, which takes DataFrames and paths. Next come entry points
with the signature ``(spark, data_dir)`` that run it on a directory of raw tables. Last are the ``*_SQL``
constants, independent DuckDB SQL reference queries that the tests compare the results against.
"""
