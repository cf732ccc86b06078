"""Sync orchestration: the order in which sources are read, tables are written and log positions are checkpointed."""
