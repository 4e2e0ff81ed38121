"""Structured Streaming jobs over bar downloads and feed replies as they land."""
