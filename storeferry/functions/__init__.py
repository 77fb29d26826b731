"""Column expressions and the small value types that parameterize them."""
