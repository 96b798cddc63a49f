"""Writers for catalog tables, relational databases and streaming tables."""
