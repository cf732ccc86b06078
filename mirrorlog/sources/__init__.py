"""Snapshot and CDC sources: live databases, Parquet extracts and JSON exports."""
