"""Operators that turn a raw corpus into training data for a language model.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""
