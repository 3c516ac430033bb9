"""Runnable queries: each takes (spark, tables_dir), reads the input tables and returns a DataFrame.

``tables_dir`` holds one Parquet file per input table (``<name>.parquet``).
"""
