"""Preparation of training text: quality, duplicates, secrets, tokens, packing and shards."""
