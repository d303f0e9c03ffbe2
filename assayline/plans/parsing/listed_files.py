"""Read both instrument feeds from files of any size on the filesystem."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.feeds import PLATE, READER
from assayline.operators.stacking import union_tables
from assayline.plans.parsing.instruments import instrument_items
from assayline.plans.parsing.reader_pieces import read_export_items
from assayline.plans.parsing.routing import path_matches_feed
from assayline.sources.inbox import read_inbox, filter_unchanged_files, with_text
from assayline.sources.pieces import CHUNK_BYTES


def read_listed_items(
    listing: DataFrame,
    root: str,
    quoted_breaks: bool = False,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return :func:`instrument_items` for the files under ``root`` that are unchanged since they were listed.

    Reader exports larger than ``piece_bytes`` are split across tasks and do not retain ``content`` if rejected.
    """
    is_large = (
        path_matches_feed(READER)
        & ~path_matches_feed(PLATE)
        & (F.col("size_bytes") > piece_bytes)
    )
    if listing.filter(is_large).isEmpty():
        return instrument_items(with_text(read_inbox(listing, root)), quoted_breaks)
    whole_file_items = instrument_items(
        with_text(read_inbox(listing.filter(~is_large), root)), quoted_breaks
    )
    chunked_items = read_export_items(
        filter_unchanged_files(listing.filter(is_large), root),
        root,
        piece_bytes,
        quoted_breaks,
    )
    return union_tables(
        whole_file_items,
        chunked_items.withColumn(
            READER.name,
            F.col(READER.name).cast(whole_file_items.schema[READER.name].dataType),
        ),
    )
