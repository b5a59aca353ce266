"""Structured Streaming jobs that keep tables current as files and feed rows arrive.

Revisions arrive days or months late and must not be dropped, so watermarks cannot be used to evict state.
The jobs therefore keep their state in lakehouse tables, and each batch reads only the affected partitions.
Writes are append-only: a batch adds its rows under its own load ID, along with the summaries it has
recomputed. An interruption therefore loses no data, and replaying a batch is idempotent.
"""
