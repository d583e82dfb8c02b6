"""Column expressions for numbers, monetary amounts, timestamps and returns."""
