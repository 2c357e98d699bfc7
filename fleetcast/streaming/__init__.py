"""Structured Streaming monitor over the message topic."""
