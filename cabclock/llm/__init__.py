"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, regardless of length.
- Operators named ``with_...`` preserve all rows, including duplicates, and all columns. The
  columns they add overwrite any input columns of the same name.
- Other operators read only their documented columns and ignore the rest.
- Empty input produces empty output.
"""
