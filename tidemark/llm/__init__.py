"""Operators for preparing language-model training corpora.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to whole tables under a folder.
"""
