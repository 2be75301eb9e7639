"""Structured Streaming jobs that process new files from a landing directory."""
