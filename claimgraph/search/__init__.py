"""Provider embeddings, similarity search, and retrieval of provider facts as text."""
