"""Structured Streaming jobs that keep counting tables current as lines arrive."""
