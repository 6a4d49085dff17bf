"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations):
a general function on DataFrames, and a ``run_*`` job that applies it to the
tables of a folder.  Nothing outside this package imports it.
"""
