"""Whole jobs: each takes a SparkSession and a folder of input tables.

Every job reads its tables with declared schemas, runs the operators, writes
whatever its step list asks for under the session's shared folder, and returns
the result as a DataFrame for the caller to collect or write.  Constants named
``*_SQL`` are equivalent SQL (DuckDB dialect, tables as views by name) that
state the same result; the tests compare each job with its SQL.
"""
