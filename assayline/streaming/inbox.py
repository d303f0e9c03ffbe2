"""Continuous ingestion from drop folders: each batch claims instrument files, stores their rows and archives them.

Progress is tracked in tables, so a batch interrupted at any point is completed by the next, with any checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.concurrency import side_by_side
from assayline.feeds import PLATE, READER, TEXT_SUFFIX
from assayline.operators.stacking import union_tables
from assayline.plans.loading.inbox import summarize_consumed_files
from assayline.plans.parsing.instruments import instrument_items, stacked_rows
from assayline.plans.parsing.listed_files import read_listed_items
from assayline.scratch import releasing_scratch
from assayline.sinks.archive import Archive
from assayline.sinks.audit import AuditLog, rows_appended
from assayline.sinks.quarantine import build_file_quarantine_entries
from assayline.sinks.table import LoadId, Table
from assayline.sources.inbox import (
    FILE_VERSION_KEY,
    ensure_trailing_slash,
    list_inbox,
    with_text,
)
from assayline.sources.inbox_stream import (
    BATCH_BYTES,
    ClaimStore,
    WatchConfig,
    stream_inbox,
)
from assayline.sources.pieces import CHUNK_BYTES
from assayline.storage import join, qualify_path

Clock = Callable[[], datetime]
Store = Callable[[DataFrame, LoadId, datetime], int]
"""Writes a batch's :func:`instrument_items` and returns the row count. May be retried with the same load ID."""


def get_batch_number(load_id: LoadId) -> int:
    """Return the zero-based batch number of an inbox load."""
    return load_id.number - 1


@dataclass(frozen=True)
class WatchedInbox:
    """Ingests files from each ``folder_path`` in ``folders``, relative to ``root``."""

    root: str
    folders: DataFrame
    claims: ClaimStore
    taken: Table
    """Staging table for the parsed files of the latest batch."""
    archive: Archive
    attempts: Table
    """One audit row per batch attempt, with its ``batch_no``."""
    recursive: bool = False
    batch_bytes: int = BATCH_BYTES
    quoted_breaks: bool = False
    piece_bytes: int = CHUNK_BYTES
    """Reader exports larger than this are split across tasks."""

    @classmethod
    def under(
        cls,
        warehouse: str,
        root: str,
        folders: DataFrame,
        archive_folder: str | None = None,
        **choices
    ) -> "WatchedInbox":
        """Create an inbox that stores its progress, and by default its archive, under ``warehouse``."""
        spark = folders.sparkSession
        claims = ClaimStore(qualify_path(spark, join(warehouse, "claims")))
        staging, attempts = (
            Table(spark, join(warehouse, name)) for name in ("taken", "attempts")
        )
        archive = Archive.under(spark, warehouse, archive_folder)
        return cls(
            qualify_path(spark, root),
            folders,
            claims,
            staging,
            archive,
            attempts,
            **choices
        )

    def job(
        self, store: Store, clock: Clock, afterwards: Callable[[], None] = lambda: None
    ) -> DataStreamWriter:
        """Build a stream that loads about ``batch_bytes`` per batch. Run it with ``drain`` or ``run_continuously``."""

        def process_batch(files: DataFrame, _: int) -> None:
            if self._has_stopped_batch():
                # A newer claim lists the interrupted batch's files again. Any other files are claimed again later.
                self.claims.release()
                self._attempt(store, clock())
            elif self.claims.is_open():
                self._attempt(store, clock(), lambda: self._take_claimed(files))
            afterwards()

        folders = sorted(
            path
            for (path,) in self.folders.select(
                ensure_trailing_slash("folder_path")
            ).collect()
        )
        config = WatchConfig(
            self.root,
            folders,
            TEXT_SUFFIX,
            self.recursive,
            self.batch_bytes,
            self.piece_bytes,
        )
        return stream_inbox(
            self.folders.sparkSession, config, self.claims
        ).writeStream.foreachBatch(process_batch)

    def poll(self, store: Store, run_at: datetime) -> None:
        """Load all available files as one batch, without a stream. Files are listed on the executors."""
        if self._has_stopped_batch():
            self._attempt(store, run_at)
        with releasing_scratch():
            listing = list_inbox(self.folders, TEXT_SUFFIX, self.root, self.recursive)
            if not listing.isEmpty():
                self._attempt(store, run_at, lambda: self._take(self._parsed(listing)))

    def _has_stopped_batch(self) -> bool:
        return self.taken.has(self.archive.current_load())

    def _parsed(self, listing: DataFrame) -> DataFrame:
        return read_listed_items(
            listing, self.root, self.quoted_breaks, self.piece_bytes
        )

    def _take_claimed(self, files: DataFrame) -> None:
        is_large = F.col("size_bytes") > self.piece_bytes
        items = instrument_items(with_text(files.filter(~is_large)), self.quoted_breaks)
        if self.claims.latest()["largest"] > self.piece_bytes:
            items = union_tables(
                items,
                self._parsed(self.claims.listing(files.sparkSession).filter(is_large)),
            )
        self._take(items)
        self.claims.release()

    def _take(self, items: DataFrame) -> None:
        self.taken.replace(items, self.archive.current_load())

    def _attempt(
        self,
        store: Store,
        run_at: datetime,
        stage_items: Callable[[], None] = lambda: None,
    ) -> None:
        load_id = self.archive.current_load()

        @releasing_scratch()
        def load_batch() -> int:
            stage_items()
            row_count = store(self.taken.read(), load_id, run_at)
            if not self.archive.is_open():
                self.archive.plan(
                    summarize_consumed_files(
                        self.taken.read(), [PLATE, READER], self.root
                    ),
                    run_at,
                    "text",
                )
            self.archive.finish()
            return row_count

        AuditLog(self.attempts, run_at, batch_no=get_batch_number(load_id)).step(
            "inbox", "batch", load_batch
        )
        self.taken.expire()
        self.archive.moves.expire()


def ingest_new_files(
    inbox: WatchedInbox, results: Table, quarantine: Table, clock: Clock = datetime.now
) -> DataStreamWriter:
    """Append each new file's rows to ``results``, or the whole file to ``quarantine``, exactly once, then archive it.

    Rows include their file's path, size and modification time, which distinguish files delivered to the same path.
    """

    def write_batch(items: DataFrame, load_id: LoadId, _: datetime) -> int:
        return side_by_side(
            items.sparkSession,
            lambda: rows_appended(
                results, stacked_rows(items, FILE_VERSION_KEY), load_id
            ),
            lambda: quarantine.append(
                build_file_quarantine_entries(items, "file_path"), load_id
            ),
        )[0]

    return inbox.job(write_batch, clock)
