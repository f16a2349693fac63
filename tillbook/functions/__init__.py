"""Column expressions that parse, normalise and format individual fields."""
