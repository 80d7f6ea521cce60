"""Operators for preparing text corpora for language models.

Each module holds one operator over a table of texts, vectors or labels, plus the
query that applies it to whole tables. Nothing else in the library imports them.
"""
