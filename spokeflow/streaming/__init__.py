"""Structured Streaming jobs and helpers to replay them over a stored log."""
