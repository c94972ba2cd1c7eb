"""Structured Streaming jobs over the sample and packed-block feeds."""
