"""Operators that prepare text documents for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and, where it matters,
``lang`` and ``source``) and is a function from DataFrames to a DataFrame. A missing text
counts as an empty one unless an operator says otherwise, and columns that an operator does
not read never disturb it. :mod:`snapfolio.llm.queries` applies each to a stored table.
"""
