"""Column expressions composed entirely of Spark built-in functions."""
