"""Column expressions for text, money, seeded random values and order JSON serialization."""
