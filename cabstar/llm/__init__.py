"""Operators for preparing language-model training text at scale.

Each module holds one operator that works on DataFrames of any size; ``jobs``
applies them to whole tables of a data folder.  Nothing outside this package
depends on it.
"""
