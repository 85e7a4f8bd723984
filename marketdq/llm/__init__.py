"""Preparation of training text: filtering, deduplication, search, sharding, scoring and encoding.

Every operator takes and returns DataFrames. Texts are read whole; NULL texts count as empty.
Nothing outside this subpackage imports it.
"""
