"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of texts or conversations and the
job that applies it to the tables under a folder.  Nothing else in the library
imports this subpackage.
"""
