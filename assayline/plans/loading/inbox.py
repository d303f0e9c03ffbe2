"""The two scheduled ingestion jobs, which load drop folders into workbooks, tables, the audit log and the archive.

Each run processes the files in its initial listing; later arrivals are picked up by the next run. Failed runs are safe
to retry. Files are archived only after every table has loaded. If archiving fails, the next run only resumes
archiving, so the tables retain the rows from all files.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.concurrency import side_by_side
from assayline.feeds import ENROLLMENT, PDF_SUFFIX, PLATE, READER, TEXT_SUFFIX, Feed
from assayline.functions.paths import file_name
from assayline.operators.stacking import union_tables
from assayline.operators.validation import row_validation_errors
from assayline.plans.loading.feed_load import Targets, load_feed
from assayline.plans.parsing.enrollment import decode_forms, extract_form_rows
from assayline.plans.parsing.instruments import NO_FEED, UNROUTED, feed_rows
from assayline.plans.parsing.listed_files import read_listed_items
from assayline.scratch import materialize, releasing_scratch
from assayline.sinks.archive import Archive
from assayline.sinks.audit import AuditLog
from assayline.sinks.quarantine import build_file_quarantine_entries
from assayline.sources.inbox import FILE_VERSION_KEY, list_inbox, read_inbox
from assayline.sources.pdf_marks import Decoder, decode_pages
from assayline.sources.pieces import CHUNK_BYTES
from assayline.storage import qualify_path


def run_instrument_inbox(
    root: str,
    folders: DataFrame,
    targets: Targets,
    run_at: datetime,
    multiline: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Load the plate reports and reader exports in each ``folder_path`` under ``root``.

    Routing uses only the path relative to the root. Returns one row per consumed file and feed, with its ``outcome``
    (parsed, rejected or unrouted), ``loaded_rows``, ``quarantined_rows`` and ``archive_name``.

    A reader export larger than ``chunk_bytes`` is split across tasks; if it is rejected, its content is stored in the
    archive but not in the quarantine. With ``multiline``, quoted fields may contain line breaks.
    """
    audit = AuditLog(targets.audit, run_at)

    def load_feed_items(
        items: DataFrame, feed: Feed, *extra_quarantine_feeds: str
    ) -> list[DataFrame]:
        rejected = build_file_quarantine_entries(
            items.filter(F.col("feed").isin(feed.name, *extra_quarantine_feeds)),
            "file_path",
        )
        return load_feed(
            feed_rows(items, feed),
            feed,
            "file_path",
            targets.feeds[feed.name],
            audit,
            rejected,
        )

    def load_instrument_feeds() -> DataFrame:
        items = materialize(
            read_listed_items(
                list_inbox(folders, TEXT_SUFFIX, root), root, multiline, chunk_bytes
            )
        )
        workbooks = side_by_side(
            folders.sparkSession,
            partial(load_feed_items, items, PLATE, NO_FEED),
            partial(load_feed_items, items, READER),
        )
        return _add_workbook_exports(
            summarize_consumed_files(items, [PLATE, READER], root),
            workbooks[0] + workbooks[1],
        )

    return _load_and_archive(load_instrument_feeds, targets.text_archive, "text", audit)


def run_enrollment_inbox(
    root: str,
    folders: DataFrame,
    targets: Targets,
    run_at: datetime,
    decoder: Decoder = decode_pages,
) -> DataFrame:
    """Load the enrollment forms in each ``folder_path`` under ``root``.

    Returns one row per consumed file, with its ``outcome`` (parsed or rejected), ``loaded_rows``,
    ``quarantined_rows`` and ``archive_name``.
    """
    audit = AuditLog(targets.audit, run_at)

    def load_forms() -> DataFrame:
        files = read_inbox(
            list_inbox(folders, PDF_SUFFIX, root), root
        ).withColumnRenamed("content", "pdf_bytes")
        content = F.when(F.col("reason").isNotNull(), F.col("pdf_bytes"))
        decoded = decode_forms(files, decoder).withColumns(
            {"feed": F.lit(ENROLLMENT.name), "content": content}
        )
        forms = materialize(decoded.drop("pdf_bytes"))
        rows = materialize(extract_form_rows(forms))
        rejected = build_file_quarantine_entries(forms, "file_path")
        workbooks = load_feed(
            rows,
            ENROLLMENT,
            "file_path",
            targets.feeds[ENROLLMENT.name],
            audit,
            rejected,
        )
        items = union_tables(
            forms,
            rows.withColumn(
                ENROLLMENT.name, F.struct(ENROLLMENT.item, *ENROLLMENT.columns)
            ),
        )
        return _add_workbook_exports(
            summarize_consumed_files(items, [ENROLLMENT], root), workbooks
        )

    return _load_and_archive(load_forms, targets.form_archive, "pdf", audit).drop(
        "feed"
    )


def summarize_consumed_files(
    items: DataFrame, feeds: Sequence[Feed], root: str
) -> DataFrame:
    """Return one row per file in ``items``, with its version key, ``location`` and per-feed ``outcomes``."""
    is_valid = F.coalesce(
        *(
            F.when(F.col(feed.name)[feed.item].isNotNull(), _is_valid_row(feed))
            for feed in feeds
        )
    )
    reason = F.max("reason")
    outcome = F.struct(
        "feed",
        F.when(reason.isNull(), "parsed")
        .when(reason == UNROUTED, UNROUTED)
        .otherwise("rejected")
        .alias("outcome"),
        F.count_if("valid").alias("loaded_rows"),
        F.count_if(~F.col("valid")).alias("quarantined_rows"),
    )
    location = F.concat(
        F.lit(qualify_path(items.sparkSession, root).rstrip("/") + "/"),
        F.ltrim("file_path", F.lit("/")),
    )
    return (
        items.withColumn("valid", is_valid)
        .groupBy(*FILE_VERSION_KEY, "feed")
        .agg(outcome.alias("outcome"))
        .groupBy(*FILE_VERSION_KEY)
        .agg(F.collect_list("outcome").alias("outcomes"))
        .withColumn("location", location)
    )


def _is_valid_row(feed: Feed) -> Column:
    return (
        row_validation_errors(
            [replace(field, name=f"{feed.name}.{field.name}") for field in feed.fields]
        )
        == ""
    )


def _add_workbook_exports(
    inputs: DataFrame, workbooks: Sequence[DataFrame]
) -> DataFrame:
    exports = (
        df.select(F.col("path").alias("location"), file_name("path").alias("file_path"))
        for df in workbooks
    )
    return union_tables(inputs, *exports)


def _load_and_archive(
    load: Callable[[], DataFrame],
    archive: Archive,
    timestamp_style: str,
    audit: AuditLog,
) -> DataFrame:
    if not archive.is_open():
        with releasing_scratch():
            archive.plan(load(), audit.run_at, timestamp_style)
    audit.step("inbox", "archive", archive.finish)
    return archive.moves.read().select(
        "file_path", F.inline("outcomes"), "archive_name"
    )
