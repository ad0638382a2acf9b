"""Operators that prepare a text corpus for language-model training.

A document DataFrame has an integer ``doc_id`` and a string ``text`` column. Either may contain
nulls or duplicates. Nothing else in the library depends on this package.
"""
