"""Operators that turn a raw corpus into training data for language models.

Every operator takes a DataFrame and the names of its input columns. Other columns may have any
name. When they are passed through, an output column overwrites any column with the same name.
"""
