"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames, and a query that
applies it to the tables of a folder. Nothing outside this package uses it.
"""
