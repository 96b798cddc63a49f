"""Indexed access to web archive (WARC) files."""
