"""URL and text filters implemented using only Spark built-in functions."""
