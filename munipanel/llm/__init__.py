"""Operators that prepare text for training language models: cleaning, near-duplicate and
passage removal, mixing, packing, token files, scoring and vector search."""
