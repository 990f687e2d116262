"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface; ``jobs`` holds the thin
queries that apply them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
