"""Preparation of text corpora for training language models.

Each module holds one operator over a frame of documents; ``jobs`` applies the
operators to whole tables. Nothing outside this package imports it.
"""
