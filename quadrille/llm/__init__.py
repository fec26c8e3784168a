"""Operators that turn raw pages and documents into training data for language models.

The rest of the library does not depend on this package. Each operator has its own module, and
:mod:`quadrille.llm.jobs` applies the operators to the tables in a data directory.
"""
