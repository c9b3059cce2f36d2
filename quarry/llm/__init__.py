"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames that works on any
table with the columns it names.  ``queries`` applies every operator to the
``documents`` table of a folder.
"""
