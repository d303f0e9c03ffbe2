"""Parse raw deliveries into rows of string values."""
