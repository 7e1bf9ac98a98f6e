"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators read
the ``doc_id`` (integer) and ``text`` columns, and output columns overwrite existing columns with
the same name.
"""
