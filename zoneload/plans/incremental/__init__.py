"""Incremental batch updates to persisted tables."""
