"""Operators that prepare text corpora for training language models.

``documents`` tables have a ``doc_id`` (long) and a ``text`` (string); each operator reads the
columns that it names and ignores all others, whatever they are called.
"""
