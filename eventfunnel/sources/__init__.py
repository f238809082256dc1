"""Readers for request logs, configuration tables and message payloads."""
