"""Operators that turn raw documents into language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame with
its parameters as arguments. ``jobs`` applies them to stored tables.
"""
