"""Column expressions: parsing, text measures, row keys and sentiment."""
