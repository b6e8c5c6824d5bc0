"""Change tracking over the load history, and incremental updates of stored tables."""
