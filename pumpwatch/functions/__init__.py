"""Column-expression helpers built from Spark's built-in functions."""
