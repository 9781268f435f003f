"""Column expressions: per-row features and word-form parsing."""
