"""Text preprocessing for LLM training: filtering, deduplication, scoring, tokenisation and data layout.

Nothing else in the library depends on this subpackage.
"""
