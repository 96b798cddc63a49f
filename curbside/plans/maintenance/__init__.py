"""Jobs that repair, merge into and summarise stored tables."""
