"""Cluster runtime utilities: session setup, shared scratch storage and task parallelism."""
