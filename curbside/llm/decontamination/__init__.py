"""Detect benchmark contamination in a corpus, including fuzzy matches."""
