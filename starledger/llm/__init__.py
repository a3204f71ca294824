"""Operators that prepare text collections for training language models.

Every operator is a DataFrame function; ``jobs`` applies each of them to the
``documents`` table of a data folder.
"""
