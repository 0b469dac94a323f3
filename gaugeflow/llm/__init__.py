"""Operators that prepare text corpora for training language models.

They work on tables of documents, vectors and web pages, and need nothing
from the rest of the library but its session helpers.
"""
