"""Preparation of training text: quality rules, deduplication, scoring, mixing,
packing, sharding and vector search over a documents table."""
