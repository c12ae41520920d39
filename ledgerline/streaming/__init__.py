"""Structured Streaming jobs that keep current tables and daily totals up to date."""
