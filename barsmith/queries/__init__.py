"""Predefined reports and jobs over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables use
a temporary warehouse and return the data read back from it. Where a query can be expressed in plain SQL,
the equivalent DuckDB statement is defined next to it as a constant, and tests check that the results match.
"""
