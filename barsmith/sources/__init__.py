"""Data sources: CSV exports, Parquet snapshots and database views."""
