"""Jobs that access tables through SQL statements or a database connection."""
