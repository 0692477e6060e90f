"""Operators that prepare text for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions,
plus a thin query that applies it to a folder of tables.  Nothing outside
this package depends on it.
"""
