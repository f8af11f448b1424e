"""Column functions: text cleaning, tokens, hashing and classification metrics."""
