"""Column expressions: time stamps and JSON records."""
