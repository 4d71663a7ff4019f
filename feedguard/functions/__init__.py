"""Column expressions: parsing, text clean-up, derived fields and exact money arithmetic."""
