"""Batch jobs and reports.

Functions that take a ``Warehouse`` modify it. Functions that take ``(spark, data_dir)`` only read that
directory: they either build a report, or dry-run a job in a scratch warehouse and return its output. Each
module has a companion ``*_sql`` module with a DuckDB SQL reference implementation that the tests compare against.
"""
