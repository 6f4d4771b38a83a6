"""Column expressions for money, growth and discounting, based on Spark's built-in functions."""
