"""Structured Streaming views that keep the migration's tables current between batch runs."""
