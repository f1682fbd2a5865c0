"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of a corpus folder. Nothing else in the library imports this package.
"""
