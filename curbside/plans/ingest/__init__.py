"""Jobs that load delivered CSV files into tables."""
