"""Operators that turn crawled text documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. ``queries`` applies each of them to a data folder.
Nothing else in the library depends on this package.
"""
