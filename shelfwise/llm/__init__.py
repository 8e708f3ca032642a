"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` has the thin functions of (spark, folder) over the corpus tables.
"""
