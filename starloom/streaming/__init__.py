"""Streaming jobs that consume ratings and update stored tables with exactly-once semantics."""
