"""Idempotent writers: retrying a batch does not duplicate stored output."""
