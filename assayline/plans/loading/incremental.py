"""Incremental loads that track consumed files in a manifest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import PDF_SUFFIX, TEXT_SUFFIX
from assayline.functions.paths import (
    archive_name,
    file_name,
    format_run_timestamp,
    timestamp_literal,
)
from assayline.operators.keyed import lookup_join, filter_new_rows, filter_by_id_ranges
from assayline.operators.stacking import union_tables
from assayline.plans import DEFAULT_RUN_AT
from assayline.plans.loading.working_copy import scratch_table
from assayline.plans.parsing.listing import load_all_deliveries
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.plans.parsing.reader import parse_reader_rows
from assayline.plans.parsing.routing import with_suffix
from assayline.scratch import cached, new_scratch_path
from assayline.sinks.archive import ARCHIVED
from assayline.sinks.audit import AuditLog
from assayline.sinks.table import Table
from assayline.sources.inbox import FILE_VERSION_KEY
from assayline.sources.tables import read_file_table, read_table
from assayline.storage import join

MANIFEST_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp_ntz, run_at timestamp_ntz, load_status string, "
    "file_id bigint, run_no int"
)

FileSelector = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the files and the manifest, and returns the version key and ``file_id`` of each file to load."""


def new_versions(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the delivery with the lowest ``file_id`` for each file version not marked as archived in the manifest."""
    versions = files.groupBy(*FILE_VERSION_KEY).agg(F.min("file_id").alias("file_id"))
    return filter_new_rows(
        versions, manifest.filter(F.col("load_status") == ARCHIVED), FILE_VERSION_KEY
    )


def find_new_deliveries(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return all deliveries missing from the manifest, including duplicates of a known file version."""
    return filter_new_rows(
        files.select(*FILE_VERSION_KEY, "file_id"), manifest, ["file_id"]
    )


def read_claimed_files(files: DataFrame, claimed: DataFrame) -> DataFrame:
    """Read the text of the claimed deliveries, pruning by ID range to avoid scanning the full history."""
    candidates = filter_by_id_ranges(
        files.select("file_id", "file_path", "file_text"), claimed, "file_id"
    )
    return candidates.join(claimed, "file_id", "left_semi")


@dataclass(frozen=True)
class AppendLoad:
    """Appends the rows of new instrument files to the plate and reader tables, exactly once.

    Each run first persists the list of files it claims. The three subsequent writes use the run number as an
    idempotency key, and the manifest is written last. If a run is interrupted, the next call resumes the same files.
    """

    plate: Table
    reader: Table
    manifest: Table
    claims: Table
    audit: Table

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "AppendLoad":
        return cls(
            *(
                Table(spark, join(base_dir, name))
                for name in ("plate", "reader", "manifest", "claims", "audit")
            )
        )

    def run(
        self,
        files: DataFrame,
        run_at: datetime,
        select_new: FileSelector = new_versions,
    ) -> None:
        """Load the ``files`` chosen by ``select_new``, or resume an interrupted run, and log the outcome."""
        text_files = with_suffix(files, TEXT_SUFFIX)
        AuditLog(self.audit, run_at).step(
            "inbox", "load", lambda: self._load(text_files, run_at, select_new)
        )

    def _load(
        self, files: DataFrame, run_at: datetime, select_new: FileSelector
    ) -> int:
        load_id = self.manifest.next_load("append")
        claimed = self.claims.replace(
            select_new(files, self.manifest.read(MANIFEST_SCHEMA)), load_id
        )
        file_count = claimed.count()
        if file_count:
            with cached(read_claimed_files(files, claimed)) as claimed_files:
                self.plate.append(
                    parse_plate_rows(claimed_files).drop("file_path"), load_id
                )
                self.reader.append(
                    parse_reader_rows(claimed_files).drop("file_path"), load_id
                )
        entries = claimed.select(
            *FILE_VERSION_KEY,
            timestamp_literal(run_at).alias("run_at"),
            F.lit(ARCHIVED).alias("load_status"),
            "file_id",
            F.lit(load_id.number).alias("run_no"),
        )
        self.manifest.append(entries, load_id)
        return file_count

    def account(self) -> DataFrame:
        """Return the run number and the manifest, plate and reader row counts for each delivery in the manifest."""

        def count_rows_per_file(table: Table, count_column: str) -> DataFrame:
            return (
                table.read("file_id bigint")
                .groupBy("file_id")
                .agg(F.count("*").alias(count_column))
            )

        return (
            self.manifest.read(MANIFEST_SCHEMA)
            .filter(F.col("file_id").isNotNull())
            .groupBy("file_id", "file_path", "run_no")
            .agg(F.count("*").alias("manifest_rows"))
            .join(count_rows_per_file(self.plate, "plate_rows"), "file_id", "left")
            .join(count_rows_per_file(self.reader, "reader_rows"), "file_id", "left")
            .fillna(0, ["plate_rows", "reader_rows"])
        )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    arrival_cutoffs: Sequence[datetime | None] = (datetime(2024, 11, 1), None, None),
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run incremental loads starting from the stored manifest, and report which run loaded each delivery.

    Each entry of ``arrival_cutoffs`` triggers one run over the deliveries that arrived before it, or all if ``None``.
    """
    loader = AppendLoad.under(spark, new_scratch_path(spark, "incremental"))
    loader.manifest.replace(
        union_tables(
            loader.manifest.read(MANIFEST_SCHEMA),
            read_table(spark, data_dir, "load_manifest"),
        )
    )
    files = read_file_table(spark, data_dir)
    for cutoff in arrival_cutoffs:
        loader.run(
            (
                files.filter(F.col("arrived_at") < timestamp_literal(cutoff))
                if cutoff
                else files
            ),
            cutoff or run_at,
        )
    return loader.account().select(
        "file_id", "file_path", "run_no", "plate_rows", "reader_rows"
    )


def record_consumed(files: DataFrame, manifest: Table, run_at: datetime) -> None:
    """Append new file versions to the manifest, each with its archive name and the run timestamp."""
    run_timestamp = timestamp_literal(run_at)
    is_form = F.col("file_path").endswith(PDF_SUFFIX)
    formatted_timestamp = F.when(
        is_form, format_run_timestamp(run_timestamp, "pdf")
    ).otherwise(format_run_timestamp(run_timestamp, "text"))
    entries = (
        files.select(*FILE_VERSION_KEY)
        .distinct()
        .withColumns(
            {
                "archive_name": archive_name(
                    file_name("file_path"), formatted_timestamp
                ),
                "run_at": run_timestamp,
            }
        )
    )
    manifest.append(
        filter_new_rows(entries, manifest.read(entries.schema), FILE_VERSION_KEY)
    )


def archive_consumed_files(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Record all consumed file versions, and count how many would share a name in one flat archive folder."""
    manifest = scratch_table(spark, "manifest")
    record_consumed(
        load_all_deliveries(spark, data_dir).filter(
            F.col("file_path").endswith(F.col("kind"))
        ),
        manifest,
        run_at,
    )
    entries = manifest.read()
    name_counts = entries.groupBy("archive_name").agg(
        F.count("*").alias("same_name_count")
    )
    return lookup_join(entries, name_counts, ["archive_name"]).select(
        *FILE_VERSION_KEY, "archive_name", "same_name_count"
    )
