"""Prepare a text corpus for model training: extraction, filtering, deduplication, formatting and packing.

Documents are rows with a bigint `doc_id` and a string `text`. Every operator takes and returns
DataFrames, and nothing else in gridlake depends on this package.
"""
