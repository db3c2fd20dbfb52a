"""Column expressions for indices, seeded random numbers, text lines and short dense vectors."""
