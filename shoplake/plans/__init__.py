"""Batch jobs and reports, one package per domain.

Each package's modules transform DataFrames. Its ``queries`` module runs them on the tables in a
data directory, and its ``expected_sql`` module provides independent reference queries in DuckDB
SQL for the tests to compare against.
"""
