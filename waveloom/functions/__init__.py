"""Column expressions: text cleaning, CSV fields, header names, wave names and keys."""
