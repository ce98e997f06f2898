"""Runnable queries and batch jobs over the stored trip tables.

Every query is a function ``(spark, folder)`` that reads the tables stored in
``folder`` and returns a DataFrame. Queries with a fixed answer carry the same
answer written as DuckDB SQL (a ``*_SQL`` constant beside the function) over
views named after the tables, which the tests compare against.
"""
