"""Operators that prepare texts for training language models.

Each module holds one operator; ``jobs`` applies them to whole tables.
"""
