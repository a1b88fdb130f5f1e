"""Structured Streaming jobs over the sell-out delivery feed."""
