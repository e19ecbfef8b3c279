"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them,
with production settings, to the tables ``documents``, ``pages`` and ``labels``.
Nothing else in the library imports this subpackage.
"""
