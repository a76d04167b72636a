"""Column expressions: parsing, distances, buckets and labels."""
