"""Operators that turn a raw text corpus into training data for language models.

Functions named ``with_...`` preserve all input rows and columns and add their own columns,
overwriting any with the same name. Other functions document the columns they return.
"""
