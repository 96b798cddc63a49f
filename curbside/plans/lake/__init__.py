"""Data lake jobs: versioning, retention, restores and publishing."""
