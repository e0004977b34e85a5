"""Near-duplicate detection with LSH forest candidate generation and exact Jaccard verification."""
