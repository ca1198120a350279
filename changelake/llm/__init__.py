"""Operators that prepare large text corpora for language-model training.

Every operator is a function over DataFrames with its own general interface;
``queries`` applies them to the tables of a folder.
"""
