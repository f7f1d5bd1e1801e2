"""LLM data preparation: extraction, filtering, deduplication, tokenization, packing, chat formatting and search.

Operators take DataFrames; ``jobs`` applies them to stored tables. Nothing else in Larder imports this package.
"""
