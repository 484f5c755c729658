"""Column expressions for names, dates, coordinates and labels, using only Spark's built-in functions."""
