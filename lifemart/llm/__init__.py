"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables under a data folder. Nothing else in the library imports this package.
"""
