"""Operators that turn a text corpus into training data for language models.

Every operator selects the columns it needs and returns its own output columns, so extra input
columns cannot cause name collisions. Nothing else in the library imports this package.
"""
