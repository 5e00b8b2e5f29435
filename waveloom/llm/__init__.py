"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package.
"""
