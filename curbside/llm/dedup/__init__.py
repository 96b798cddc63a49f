"""Text deduplication for corpora."""
