"""Operators for preparing language-model training data.

Each module holds one operator: it takes DataFrames and column names and returns
a DataFrame.  ``queries`` applies them to the tables of a data folder.
"""
