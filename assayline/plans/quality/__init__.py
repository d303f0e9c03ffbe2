"""Data quality reports for deliveries and loads."""
