"""Column expressions: strict parsing of raw text and seeded row keys."""
