"""Operators that turn raw documents and web pages into training data for language models.

Row-level operators are column functions, so they can be used in any ``select`` or ``where``.
Cross-row operators take a DataFrame and the input columns. Neither kind is affected by other
columns, regardless of their names. Nothing else in the library imports this package.
"""
