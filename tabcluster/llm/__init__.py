"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` (bigint) and ``text``, plus ``lang`` or ``source`` where an
operator requires them. Nothing else in the library depends on this package.
"""
