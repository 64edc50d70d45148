"""Operators that prepare text corpora for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column; a *pages* table has an integer ``page_id``
plus ``url`` and ``html`` columns. Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Null IDs are passed through and never take precedence over a non-null ID.
- IDs need not be unique. Reports have one row per input row, and each row is evaluated on its own text.
- Extra columns, regardless of name, are ignored by reports and passed through unchanged by filters.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
