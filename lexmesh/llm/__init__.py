"""Operators that turn raw text tables into training data for language models.

Each module holds one operator with its own general interface; ``queries``
applies them with production parameters to a data folder. Tasks of the
operators that run Python import this package, so executors need it on their
path (``--py-files`` or an installed copy).
"""
