"""Structured Streaming jobs. Each takes streaming DataFrames and returns a writer that is ready to start."""
