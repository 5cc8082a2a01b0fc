"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a thin job of
``(spark, folder)`` that applies it to the ``documents`` table of a folder.
Nothing outside this subpackage imports it.
"""
