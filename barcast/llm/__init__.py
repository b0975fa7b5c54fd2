"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``; other columns are passed through. An
operator that adds a column overwrites any input column of that name and leaves the rest unchanged.
Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
"""
