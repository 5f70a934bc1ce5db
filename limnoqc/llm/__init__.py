"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

Operators take a DataFrame of documents with at least `doc_id` (bigint) and `text`. A word is a run
of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Input
text is never truncated. An empty DataFrame gives an empty result. Columns added by an operator
overwrite input columns of the same name; other extra columns do not affect processing.
"""
