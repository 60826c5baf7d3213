"""Column expressions for text, time, JSON and message fields, using built-in Spark functions."""
