"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the directory path. Queries that can be expressed in SQL
have an equivalent DuckDB statement defined next to them, and the tests compare the results.
"""
