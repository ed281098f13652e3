"""Column expressions for JSON parsing, dates and change-detection hashing."""
