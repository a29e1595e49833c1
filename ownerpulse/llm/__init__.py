"""Preparation of text corpora for training language models.

Operators over DataFrames of documents, web pages and vectors; ``queries``
holds the jobs of ``(spark, tables_dir)`` built from them.
"""
