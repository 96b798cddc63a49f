"""Ingest, validate and analyse taxi trip files with Apache Spark."""

__version__ = "0.1.0"
