"""Data sources: stored tables, drop folders and PDF content."""
