"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``reports``
binds them to the tables of a data-set folder. Nothing outside this package
imports it.
"""
