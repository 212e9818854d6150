"""Column expressions: JSON decoding and encoding, exact means, tokens and times."""
