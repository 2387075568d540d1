"""Filter, deduplicate, encode and store a text corpus for language model training."""
