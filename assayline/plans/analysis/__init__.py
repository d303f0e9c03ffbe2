"""Laboratory reports on the loaded tables."""
