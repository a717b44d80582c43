"""Structured Streaming jobs over the posting and account feeds."""
