"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of the shop's Parquet tables.

Queries that save a model or table accept ``keep_at`` as a persistent output path, and default to a scratch directory.
Each ``*_sql`` module defines the equivalent DuckDB SQL, which the tests use as a reference.
"""
