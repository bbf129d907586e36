"""Column expressions and SQL functions. All are composed of Spark's built-in functions."""
