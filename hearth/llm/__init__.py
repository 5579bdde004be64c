"""Operators for preparing text corpora: language identification, duplicate
removal, source mixing, tokenization, personal-data, toxicity and licence
scans, main-text extraction and exact vector search.

Each module holds one operator with a DataFrame-in, DataFrame-out interface.
``queries`` applies them to the ``documents``, ``pages`` and ``embeddings``
tables of a data folder.
"""
