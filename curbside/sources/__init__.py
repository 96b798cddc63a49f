"""Readers for CSV files, the delivery archive, Parquet datasets, SQL scripts and databases."""
