"""Text corpus preparation for language models: filtering, deduplication, mixing, tokenization and sharding.

Operators take and return DataFrames; `queries` applies them to a data directory. Columns that an
operator doesn't reference pass through unchanged, regardless of their names, and an output column overwrites an
input column of the same name. Nothing else in the library depends on this package.
"""
