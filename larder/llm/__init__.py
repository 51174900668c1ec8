"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and beside it
a job of (spark, tables_folder) that applies the operator to the stored tables.
Operators read only the columns they name, so extra columns never clash with theirs.
"""
