"""Structured Streaming jobs that consume the change feed and incoming endpoint responses."""
