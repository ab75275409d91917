"""DataFrame building blocks: curve expansion, deduplication, checks and merges."""
