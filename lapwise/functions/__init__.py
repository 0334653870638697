"""Column expressions: parsing, speeds, labels, pseudonyms and rounding."""
