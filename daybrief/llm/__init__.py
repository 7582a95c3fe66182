"""LLM text preprocessing: extraction, filtering, deduplication, tokenization and search."""
