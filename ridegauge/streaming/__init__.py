"""Structured Streaming jobs over requests, the prediction log and scraped metrics pages."""
