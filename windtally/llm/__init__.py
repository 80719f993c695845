"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames of documents (``doc_id``,
``text`` and any further columns) or chat turns, plus a ``(spark, tables_dir)``
job that applies it to the stored tables.
"""
