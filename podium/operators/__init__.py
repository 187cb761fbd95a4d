"""Table operators: staging, dimensions, facts, lookups and numbering."""
