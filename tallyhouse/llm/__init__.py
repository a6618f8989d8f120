"""Operators that prepare text corpora for language-model training.

Every operator is a function over DataFrames with its own column names as
parameters; ``queries`` applies them to whole tables of a folder.
"""
