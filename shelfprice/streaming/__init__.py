"""Structured Streaming jobs for the catalog update feed and incoming predictions."""
