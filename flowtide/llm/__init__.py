"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and the report built on
it. Nothing else in the library imports this package.
"""
