"""Tests for the curbside library."""
