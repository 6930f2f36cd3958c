"""Structured Streaming jobs that keep the lake, the bridge table and the summaries up to date."""
