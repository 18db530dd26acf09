"""Column expressions: date parsing, code mapping, bins, key hashing and test distributions."""
