"""Operators that turn a document corpus into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole tables.
"""
