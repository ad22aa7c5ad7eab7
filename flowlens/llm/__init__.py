"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a report over
the ``documents`` (or ``pages``) table of a data folder. Nothing outside this
subpackage imports it.
"""
