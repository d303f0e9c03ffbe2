"""Move processed inputs and exported workbooks to the archive. Files are never overwritten or deleted."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.paths import (
    archive_name,
    file_name,
    folder_of,
    format_run_timestamp,
    timestamp_literal,
)
from assayline.sinks.audit import write_and_count
from assayline.sinks.table import LoadId, Table
from assayline.sources.inbox import (
    FILE_VERSION_KEY,
    ORIGINALS_FOLDER,
    modified_at,
    repartition_files,
)
from assayline.storage import (
    CrossDeviceError,
    copy,
    describe,
    exists,
    join,
    move,
    qualify_path,
)

ARCHIVED = "archived"
CHANGED = "changed"
MISSING = "missing"

_RECORDED_COLUMNS = (*FILE_VERSION_KEY, "archive_name", "archive_path", "run_at")


@dataclass(frozen=True)
class Archive:
    """Archives files in two phases: persist the planned ``moves``, then execute and record them in the ``manifest``.

    If ``folder`` is on another volume, each file is copied there. The original is moved to the drop folder's
    ``.archived`` subfolder, where it stays until the file share's retention policy removes it.
    """

    folder: str
    moves: Table
    manifest: Table

    @classmethod
    def under(
        cls, spark: SparkSession, warehouse: str, folder: str | None = None
    ) -> "Archive":
        tables = (Table(spark, join(warehouse, name)) for name in ("moves", "manifest"))
        return cls(qualify_path(spark, folder or join(warehouse, "archive")), *tables)

    def current_load(self) -> LoadId:
        """Return the load ID of the in-progress or next run. A run is complete once its files are in the manifest."""
        return self.manifest.next_load("inbox")

    def is_open(self) -> bool:
        """Return whether a run has planned its moves but not yet completed them."""
        return self.moves.has(self.current_load())

    def plan(self, files: DataFrame, run_at: datetime, timestamp_style: str) -> None:
        """Persist the move plan: all columns of ``files`` plus the destination for each source ``location``.

        Each run has its own folder, which preserves the directory structure of ``file_path``. Timestamped and
        non-timestamped file names go in separate subfolders to prevent name collisions.
        """
        run_folder = f"{run_at:%Y-%m-%d}_{uuid.uuid4().hex}"
        target_name = archive_name(
            file_name("file_path"),
            format_run_timestamp(timestamp_literal(run_at), timestamp_style),
        )
        subfolder = F.when(
            target_name == file_name("file_path"), "unstamped"
        ).otherwise("stamped")
        relative_path = F.ltrim(
            F.concat(folder_of("file_path"), target_name), F.lit("/")
        )
        archive_columns = {
            "archive_name": target_name,
            "archive_path": F.concat_ws(
                "/", F.lit(join(self.folder, run_folder)), subfolder, relative_path
            ),
            "kept_at": F.concat(
                folder_of("location"),
                F.lit(f"{ORIGINALS_FOLDER}/{run_folder}/"),
                file_name("location"),
            ),
            "run_at": timestamp_literal(run_at),
        }
        self.moves.replace(files.withColumns(archive_columns), self.current_load())

    def finish(self) -> int:
        """Execute pending moves, record all planned moves in the manifest, and return the number of archived files.

        A file that no longer matches its recorded ``size_bytes`` and ``modified_at``, if present, was modified after
        it was read and is left for the next run.
        """
        planned_moves = repartition_files(
            self.moves.read().select("location", "kept_at", *_RECORDED_COLUMNS)
        )
        results = planned_moves.mapInArrow(
            _move_files, f"{planned_moves.schema.toDDL()}, load_status string"
        )
        write_manifest = partial(self.manifest.append, load_id=self.current_load())
        return write_and_count(
            write_manifest,
            results.select(*_RECORDED_COLUMNS, "load_status"),
            only=F.col("load_status") == ARCHIVED,
        )


def _move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "load_status", pa.array(map(_move_file, batch.to_pylist()), pa.string())
        )


def _move_file(file: dict) -> str:
    """Archive one file and return its status. Idempotent: a retried task or run resumes a partial move."""
    if exists(file["archive_path"]):
        return ARCHIVED
    if not exists(file["kept_at"]):
        file_info = describe(file["location"])
        if not file_info.is_file:
            return MISSING
        if file["modified_at"] and (file_info.size, modified_at(file_info)) != (
            file["size_bytes"],
            file["modified_at"],
        ):
            return CHANGED
        try:
            move(file["location"], file["archive_path"])
            return ARCHIVED
        except CrossDeviceError:
            move(file["location"], file["kept_at"])
    copy(file["kept_at"], file["archive_path"])
    return ARCHIVED
