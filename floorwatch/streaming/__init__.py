"""Structured Streaming jobs: the raw log as a file stream into the warehouse."""
