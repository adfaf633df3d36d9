"""Structured Streaming jobs over the order topic and the raw zone."""
