"""Near-duplicate detection for embedding vectors."""
