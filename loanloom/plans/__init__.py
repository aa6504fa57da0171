"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data
also take an ``output`` folder, which defaults to a new scratch folder. Each ``*_sql`` module holds
DuckDB SQL reference implementations of its sibling module's jobs, which the tests compare against.
"""
