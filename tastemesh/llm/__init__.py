"""Prepare a text corpus for language-model training: filter, deduplicate, score, mix and encode.

Operators read ``doc_id`` and ``text`` from a documents table and ignore all other columns,
regardless of name. Each module's main function documents how it handles edge-case rows; empty
input produces empty output. Nothing else in the library imports this subpackage.
"""
