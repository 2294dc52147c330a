"""Structured Streaming jobs that keep tables current and notify subscribers."""
