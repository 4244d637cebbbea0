"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All document operators follow
these conventions:

- Every row is a document, even if its id is null or duplicated, so a repeated row counts as an
  exact duplicate. Where order matters, documents are ordered by ascending id with nulls last.
- Null text is treated as an empty string, and text is never truncated.
- Results are added as columns, overwriting input columns with the same name. All other columns
  pass through unread, regardless of their names and values.
- An empty input produces an empty output.
"""
