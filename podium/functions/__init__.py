"""Column expressions: cleaning, keys, ordering and text search."""
