"""Operators that prepare a text corpus for training language models.

They share these conventions:

* Null text is treated as an empty string, and empty input produces an empty result.
* IDs may be null or non-unique. Rows with the same ID and text are indistinguishable duplicates.
* An operator that adds columns returns every input row once, with all of its columns. An input
  column with the same name as an added column is overwritten; no other names are reserved.

Nothing else in the library depends on this package.
"""
