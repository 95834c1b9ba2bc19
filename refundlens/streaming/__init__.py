"""Structured Streaming jobs over the refund event log and arriving files."""
