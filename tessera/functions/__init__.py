"""Column expressions: tokenizing, case folding, ordering keys, hashing and vector arithmetic."""
