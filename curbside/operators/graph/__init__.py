"""Iterative graph algorithms as joins and aggregations; reliable checkpoints truncate lineage."""
