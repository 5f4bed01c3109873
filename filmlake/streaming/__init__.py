"""Structured Streaming jobs for serving requests and scoring films."""
