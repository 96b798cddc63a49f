"""Data quality jobs that profile and validate the loaded tables."""
