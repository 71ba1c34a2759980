"""Operators that prepare a text corpus for training language models.

Per-text operators are column functions: they accept any column name and return the same result for
duplicate rows. Cross-row operators take a DataFrame, read only the columns listed in their
docstrings, and are unaffected by extra columns.

All operators treat null text as empty, never truncate texts, and return empty output for empty
input. A task holds one block of texts at a time, or a single text if it exceeds the block size.
"""
