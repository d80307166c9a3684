"""Structured Streaming jobs. Each takes streams and an output directory that it resumes from."""
