"""I/O for raw text files, Parquet and CSV tables, snapshots and scratch directories."""
