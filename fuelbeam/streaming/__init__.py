"""Structured Streaming jobs over the stream of price reports."""
