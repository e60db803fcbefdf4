"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""
