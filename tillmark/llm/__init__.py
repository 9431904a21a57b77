"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column, and share these conventions:

* Words are delimited by spaces and the ASCII control characters from tab to carriage return.
* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Rows with the same ID and text are one document and share one result. Rows that only share an ID are
  different documents. Null IDs are allowed and sort last.
* Extra columns may have any name. Reports drop them; functions that return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
