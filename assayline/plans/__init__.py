"""Batch jobs for the three laboratory feeds.

A function taking ``(spark, data_dir)`` is an end-to-end job over the tables in ``data_dir``, which is read-only.
A job that modifies a table works on a copy in the shared scratch directory and returns the data it wrote.
"""

from datetime import datetime

# Default load timestamp for these jobs. It is fixed to keep their results reproducible.
DEFAULT_RUN_AT = datetime(2025, 2, 3, 4, 5, 6)
