"""Models trained on the feed data."""
