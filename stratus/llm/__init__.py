"""Text-corpus preparation: filtering, deduplication, extraction, tokenisation and packing."""
