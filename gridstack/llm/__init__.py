"""Operators for preparing training text: duplicates, quality, mixing, sharding, tokens."""
