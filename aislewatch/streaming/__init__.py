"""Incremental jobs: Structured Streaming queries and numbered loads into stored tables."""
