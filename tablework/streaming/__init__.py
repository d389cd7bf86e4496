"""Structured Streaming forms of the change-data, dedupe, window and quality operators."""
