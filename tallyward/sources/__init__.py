"""Readers and writers: Parquet and CSV sources, the warehouse, exports and SQL databases."""
