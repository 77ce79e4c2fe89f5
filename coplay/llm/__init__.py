"""Operators that prepare LLM training data: filtering, scanning, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Operators that add columns preserve every row, including duplicates, and overwrite columns of the same name.
- Operators that return a new table read only the columns that they specify.
- Empty input produces an empty result with the usual schema.
"""
