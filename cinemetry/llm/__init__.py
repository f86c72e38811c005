"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to stored tables. Nothing else in the library imports this package.
"""
