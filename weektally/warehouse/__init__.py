"""Jobs that read from the SQL warehouse."""
