"""Tests for the corpus operators. All texts, URLs and labels in them are synthetic."""
