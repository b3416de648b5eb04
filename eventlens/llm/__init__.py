"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames and columns, and
the job that applies it to a table in ``base_dir``.
"""
