"""Preparation of text and embedding corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents``, ``pages`` and ``embeddings`` tables.  Nothing
outside this package imports it.
"""
