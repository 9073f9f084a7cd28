"""Column expressions that use only built-in Spark functions."""
