"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames; `queries` applies the operators to stored tables. Unless
documented otherwise, null text is treated as empty, text is never truncated, empty input
produces empty output, and output columns overwrite input columns of the same name. Nothing
outside this subpackage depends on it.
"""
