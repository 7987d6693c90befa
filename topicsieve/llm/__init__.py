"""Operators that prepare a text corpus for training a language model.

Each module implements all or part of one operator and documents its algorithm and edge cases.
All operators follow these rules:

- Null text is treated as an empty string, and input text is never truncated.
- An empty input table produces an empty result with the usual schema.
- An output column overwrites any input column of the same name. Unrelated input columns are
  never read, regardless of their names.
- Results depend only on the rows, not on how they are partitioned across files or tasks.
"""
