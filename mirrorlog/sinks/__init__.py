"""Output sinks: Parquet tables with atomic commits, replicas, and sync state."""
