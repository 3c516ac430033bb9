"""Sinks: keyed history tables on Parquet, CSV exports and dated snapshots."""
