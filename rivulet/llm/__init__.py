"""Preparing text corpora for training language models.

Each module is one operator over a table of documents (``doc_id``, ``text``,
``source``, ...) or of embeddings; ``jobs`` applies them to the tables of a
folder.  Nothing outside this package depends on it.
"""
