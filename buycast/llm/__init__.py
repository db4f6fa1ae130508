"""Prepare text corpora for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns preserve all
rows and other columns, and overwrite any existing column with the same name as an output column.
Nothing outside this subpackage depends on it.
"""
