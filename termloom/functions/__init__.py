"""Column expressions for tokenization, term weighting and result serialization."""
