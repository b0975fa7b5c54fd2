"""Structured Streaming jobs that keep tables, responses and models up to date."""
