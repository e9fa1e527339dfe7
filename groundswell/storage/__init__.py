"""Parquet storage with writes that are safe to retry after a failure."""
