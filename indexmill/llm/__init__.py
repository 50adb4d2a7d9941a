"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables. See this package's ``README.md`` for an overview.
"""
