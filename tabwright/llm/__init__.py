"""Operators that turn a corpus of documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and always process the full text.
``jobs`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
