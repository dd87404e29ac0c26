"""Preparing text corpora for language-model training.

Operators over a table of documents (and of pages, embeddings, labels or
benchmark items): each module holds one operator with its own interface, and
``jobs`` applies them to a folder of tables.
"""
