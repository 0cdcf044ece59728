"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.  Nothing outside this package imports it.
"""
