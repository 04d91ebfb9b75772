"""Readers for the raw event log and the stored tables."""
