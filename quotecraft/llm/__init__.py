"""Operators that prepare text collections for training language models.

Each module holds one operator, with a function that takes DataFrames and
returns a DataFrame; ``queries`` applies them to stored tables. Unless a
docstring says otherwise: columns other than those named are ignored and may
have any name, a null text counts as empty, rows without an id are left out,
and an empty table gives an empty result.
"""
