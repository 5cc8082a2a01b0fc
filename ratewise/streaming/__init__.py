"""Structured Streaming jobs over arriving review and catalogue records."""
