"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. It reads only
the columns it needs, so extra columns never cause name collisions. Empty input returns no rows.

Per-document operators process every row, including duplicates. Cross-document operators need a
unique key, so they deduplicate their input with `documents.deduplicate_by_doc_id`.
"""
