"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames.  Operators
read only the columns they name, so further columns of an input never clash
with theirs.
"""
