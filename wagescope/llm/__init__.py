"""Text preprocessing for language models: extraction, filtering, deduplication, search, tokenization and packing."""
