"""Operators that prepare text for training language models.

Each module holds one operator with its own interface, and a ``*_query``
function that applies it to the tables of a data folder.
"""
