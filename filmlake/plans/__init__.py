"""End-to-end queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the matching PySpark module; the tests compare their results.
"""
