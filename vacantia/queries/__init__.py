"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB SQL equivalents of the queries in ``x``, used as references in tests.
"""
