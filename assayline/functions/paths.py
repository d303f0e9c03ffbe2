"""Column expressions for path components, run timestamps and archive file names."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run timestamp formats for logs, archived instrument files and archived forms.
TIMESTAMP_FORMATS = {
    "log": "yyyyMMdd_HH:mm:ss",
    "text": "yyyyMMdd_HHmmssSSSSSS",
    "pdf": "yyyyMMdd_HHmmss",
}

# Archived files get this prefix if they have one of these extensions.
ARCHIVE_PREFIX = "arc"
ARCHIVED_EXTENSIONS = (".txt", ".pdf", ".xlsx")


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Return the parent directory with its trailing slash, or an empty string if the path has no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal, independent of the Python and session time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def format_run_timestamp(run_at: Column, style: str) -> Column:
    """Format the run timestamp using one of the :data:`TIMESTAMP_FORMATS`."""
    return F.date_format(run_at, TIMESTAMP_FORMATS[style])


def archive_name(
    name: Column, timestamp: Column, extensions: Sequence[str] = ARCHIVED_EXTENSIONS
) -> Column:
    """Build the archive file name: ``stem.ext`` becomes ``arc_stem_timestamp.ext``.

    Names with other extensions are unchanged. So are names starting with ``arc``, which makes this idempotent.
    """
    extension_pattern = "|".join(map(re.escape, extensions))
    replacement = F.concat(F.lit(f"{ARCHIVE_PREFIX}_$1_"), timestamp, F.lit("$2"))
    return F.regexp_replace(
        name,
        F.lit(rf"(?s)^(?!{ARCHIVE_PREFIX})(.*)({extension_pattern})\z"),
        replacement,
    )
