"""Operators that turn a table of documents into training data for language models.

A documents table has an integer `doc_id` column and a `text` column. Unless an operator says otherwise, null text is
treated as empty, each row is processed independently even if its `doc_id` is null or duplicated, and empty input
produces empty output. Other columns may have any name.

Nothing else in rowguard depends on this package.
"""
