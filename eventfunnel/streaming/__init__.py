"""Structured Streaming jobs over the request-message topic."""
