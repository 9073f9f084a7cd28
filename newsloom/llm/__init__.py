"""Spark operators that turn raw documents and web pages into training data for language models.

Each operator's docstring lists its required input columns. Operators that return input rows pass all other columns
through, overwriting any that share a name with an output column.
"""
