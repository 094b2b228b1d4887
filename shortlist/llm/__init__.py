"""Operators that turn raw pages and documents into language-model training data.

The rest of the library does not depend on this package.
"""
