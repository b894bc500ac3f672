"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface: it takes DataFrames and column names and
returns DataFrames or files. ``jobs`` applies the operators with production settings to the stored
``documents``, ``pages`` and ``embeddings`` tables and reports digests of what they did.
"""
