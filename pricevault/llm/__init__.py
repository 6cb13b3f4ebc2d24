"""Operators that prepare text for language-model training.

Each module holds one operator over a documents table (doc_id, text, lang,
source and any further columns) or a messages table; ``runs`` holds the
runnable queries over a folder of stored tables.
"""
