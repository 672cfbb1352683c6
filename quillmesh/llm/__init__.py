"""Operators that turn a raw corpus into training data for language models.

Each operator takes a table of documents with at least ``doc_id`` (integer) and ``text``. It reads
whole texts, treats null text as empty, returns an empty result for empty input, and produces one
row per input row. Rows with the same ``doc_id`` and ``text`` get the same result. Other columns
never affect the result and are overwritten if they share a name with an output column.
"""
