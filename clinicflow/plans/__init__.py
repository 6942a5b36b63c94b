"""Runnable jobs: each function takes a session and a folder of tables and returns a DataFrame.

Parameters that the jobs share (the clock ``as_of`` and similar) default to the values the
service uses for its reference snapshot. Some modules also hold reference SQL (DuckDB
dialect, tables registered under their own names) stating what a job returns.
"""
