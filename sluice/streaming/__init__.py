"""Structured Streaming loads: change logs applied continuously to stored tables."""
