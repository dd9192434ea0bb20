"""Preparation of text corpora for training language models.

Operators take and return DataFrames of documents; the job functions in
``jobs`` apply them to the tables of a data folder. No other part of the
library depends on this subpackage.
"""
