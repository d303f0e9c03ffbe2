"""Split files on record boundaries when double-quoted fields may contain line breaks.

A chunk alone does not show whether it starts inside quotes, or whether a quote it leaves open is ever closed. Each
chunk is therefore scanned under both starting states and reduced to a small summary. A backward and a forward window
over a file's summaries then resolve each chunk's actual state, and a split inside a record moves to that record's end.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.arrays import pushdown_barrier
from assayline.scratch import materialize
from assayline.sources.pieces import CHUNK_BYTES, split_files, read_chunks

_WITHIN_QUOTES = r'(?:[^"]++|"")*+'


def split_files_on_records(
    files: DataFrame,
    root: str,
    chunk_bytes: int = CHUNK_BYTES,
    head_records: int = 0,
    separator: str = "|",
) -> DataFrame:
    """Like :func:`~assayline.sources.pieces.split_files`, but split on ``split_records`` records instead of lines.

    Each chunk parses to the same records on its own as it does within its file. It is about ``chunk_bytes`` long, or
    as long as its longest record requires. Files are read once, and an unreadable file remains a single chunk.
    """
    if len(separator.encode()) != 1:
        raise ValueError("the separator must be one ASCII character")
    ranges = split_files(files, root, chunk_bytes)
    chunks = read_chunks(ranges, root).filter(
        (F.col("piece_no") == 0) | ~F.length("content").eqNullSafe(0)
    )
    resolved = _resolve_quote_states(
        _summarize_chunks(
            chunks, [*files.columns, "piece_no"], separator, max(head_records, 1)
        )
    )

    ordered_window = Window.partitionBy("file_path").orderBy("piece_no")
    file_window = Window.partitionBy("file_path")
    size = F.col("size_bytes")
    count = F.array_size("record_ends")
    last_header_end = F.get(
        "record_ends",
        (head_records - 1 - (F.sum(count).over(ordered_window) - count)).cast("int"),
    )
    header_end = (
        F.coalesce(F.max("last_of_head").over(file_window), size)
        if head_records
        else F.lit(0)
    )
    first_record_start = F.when(
        F.col("begins_within"), F.get("record_ends", 0)
    ).otherwise(F.col("first_byte"))
    return materialize(
        resolved.withColumns(
            {"last_of_head": last_header_end, "start": first_record_start}
        )
        .withColumn(
            "head_end",
            F.when(F.bool_or("unreadable").over(file_window), size).otherwise(
                header_end
            ),
        )
        .filter((F.col("piece_no") == 0) | F.col("start").isNotNull())
        .withColumn(
            "start",
            F.when(F.col("piece_no") == 0, 0).otherwise(
                F.greatest("start", "head_end")
            ),
        )
        .withColumn("end", F.coalesce(F.lead("start").over(ordered_window), size))
        .filter((F.col("piece_no") == 0) | (F.col("start") < F.col("end")))
        .select(ranges.columns)
    )


def _summarize_chunks(
    chunks: DataFrame, keep_columns: list[str], separator: str, max_records: int
) -> DataFrame:
    """Summarize each chunk. ``closes`` is whether its first unescaped quote ends a field, or null if it has none."""
    text = F.col("text")
    first_byte = F.get("line_starts", 0)
    delimiters = rf"{re.escape(separator)}\r\n"
    closing_quote = rf'\A{_WITHIN_QUOTES}"(?![^{delimiters}])'
    # ISO-8859-1 maps each byte to one character, so string lengths are byte counts.
    return chunks.withColumn(
        "text", pushdown_barrier(F.decode("content", "ISO-8859-1"))
    ).select(
        *keep_columns,
        first_byte.alias("first_byte"),
        text.isNull().alias("unreadable"),
        F.when(text.rlike(rf'\A{_WITHIN_QUOTES}"'), text.rlike(closing_quote)).alias(
            "closes"
        ),
        _scan_quote_state(text, first_byte, delimiters, max_records).alias("outside"),
        _scan_quote_state(
            F.concat(F.lit('"'), text), first_byte - 1, delimiters, max_records
        ).alias("within"),
    )


def _scan_quote_state(
    text: Column, first_byte: Column, delimiters: str, max_records: int
) -> Column:
    """Return the offset of any quote left open, and the first records' end offsets assuming it is never closed."""
    open_field = rf'(?<![^{delimiters}])"{_WITHIN_QUOTES}'
    quoted_field = rf'{open_field}"(?![^{delimiters}])'
    through_open_quote = rf'\A(?:[^"]++|{quoted_field}|(?!{open_field}\z)")*+"'
    record = rf'(?:[^"\r\n]++|{quoted_field}|")*+(?>\r\n|\n|\r)'

    def get_match_end(pattern: str) -> Column:
        return first_byte + F.length(F.regexp_substr(text, F.lit(pattern)))

    record_ends = F.array(
        *(
            get_match_end(rf"\A(?:{record}){{{count}}}")
            for count in range(1, max_records + 1)
        )
    )
    return F.struct(
        (get_match_end(through_open_quote) - 1).alias("open_at"),
        record_ends.alias("record_ends"),
    )


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Add whether each chunk starts inside quotes (``begins_within``) and its first ``record_ends``.

    If both scans of a chunk end in the same state, it resets the state and earlier chunks no longer matter. Any other
    chunk preserves or toggles its starting state, so the state is the parity of a running count since the last reset.
    """
    forward = Window.partitionBy("file_path").orderBy("piece_no")
    backward = (
        Window.partitionBy("file_path")
        .orderBy(F.desc("piece_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_closed = F.col("closed_later")
    open_from_outside, open_from_inside = (
        is_closed & F.col(name)["open_at"].isNotNull() for name in ("outside", "within")
    )
    toggle = open_from_outside.cast("int")
    toggle_count = F.col("turns")
    count_at_reset = F.max(
        F.when(open_from_outside == open_from_inside, toggle_count - toggle).otherwise(
            0
        )
    ).over(forward)
    selected_scan = F.when(F.col("begins_within"), F.col("within")).otherwise(
        F.col("outside")
    )

    def is_record_end(offset: Column) -> Column:
        return offset.isNotNull() & (
            ~F.col("ends_within") | (offset <= selected_scan["open_at"])
        )

    return (
        summaries.withColumn(
            "closed_later",
            F.last("closes", ignorenulls=True).over(backward).eqNullSafe(True),
        )
        .withColumn("turns", F.sum(toggle).over(forward))
        .withColumn("ends_within", (toggle_count - count_at_reset) % 2 == 1)
        .withColumn("begins_within", F.lag("ends_within", default=False).over(forward))
        .withColumn(
            "record_ends", F.filter(selected_scan["record_ends"], is_record_end)
        )
    )
