"""Article search: text encoders, the vector index and similarity search."""
