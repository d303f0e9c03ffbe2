"""Reusable, feed-agnostic DataFrame transformations."""
