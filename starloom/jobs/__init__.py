"""Batch jobs that read and write tables at the given paths and are safe to rerun."""
