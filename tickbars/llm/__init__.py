"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators treat null text as an empty string, produce one output row
per input row, and overwrite any input column that has the same name as a result column.
"""
