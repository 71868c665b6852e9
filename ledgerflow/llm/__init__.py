"""Operators that prepare text corpora: dedup, filtering, mixing, formatting and sharding."""
