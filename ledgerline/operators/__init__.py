"""Relational building blocks: upserts, surrogate keys, history, summaries, hierarchies."""
