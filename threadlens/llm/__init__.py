"""Operators that prepare text collections for training language models.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to a table folder.
"""
