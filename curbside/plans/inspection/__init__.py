"""Jobs that profile delivered files before ingestion."""
