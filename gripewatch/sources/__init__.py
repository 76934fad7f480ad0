"""Feedback sources and sinks: Parquet extracts, CSV files and synthetic test data."""
