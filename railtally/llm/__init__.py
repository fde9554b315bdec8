"""Text corpus preprocessing for LLMs: filtering, deduplication, tokenisation and packing."""
