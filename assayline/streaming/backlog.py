"""Load a backlog of instrument files, in size-limited batches, into one plate table and one reader table."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.concurrency import side_by_side
from assayline.feeds import PLATE, READER
from assayline.operators.keyed import lookup_join
from assayline.operators.stacking import union_tables
from assayline.operators.validation import with_load_time
from assayline.plans.loading.screening import screen_items
from assayline.sinks.audit import FAILED, rows_appended
from assayline.sinks.table import LoadId, Table
from assayline.sources.inbox import FILE_VERSION_KEY
from assayline.storage import join
from assayline.streaming.inbox import Clock, WatchedInbox, get_batch_number

# Paths are unique within a batch, so these columns identify a row's source file.
_LINEAGE_COLUMNS = ["batch_no", "file_path"]


@dataclass(frozen=True)
class BacklogLoad:
    """Appends valid rows to ``plate`` and ``reader``, and records each batch's input files in ``files``."""

    inbox: WatchedInbox
    plate: Table
    reader: Table
    quarantine: Table
    files: Table

    @classmethod
    def under(
        cls, warehouse: str, root: str, folders: DataFrame, **choices
    ) -> "BacklogLoad":
        """Create a load with all tables under ``warehouse``. ``choices`` are inbox options, such as ``batch_bytes``."""
        table_names = "plate", "reader", "quarantine", "files"
        tables = (
            Table(folders.sparkSession, join(warehouse, name)) for name in table_names
        )
        return cls(WatchedInbox.under(warehouse, root, folders, **choices), *tables)

    def job(self, clock: Clock = datetime.now) -> DataStreamWriter:
        return self.inbox.job(self._store, clock)

    def batches(self) -> DataFrame:
        """Summarize the audit log per batch: ``failed_attempts``, and ``batch_rows`` once an attempt has succeeded."""
        attempts = self.inbox.attempts.read(
            "batch_no long, status string, row_count long"
        )
        is_failed = F.col("status") == FAILED
        return attempts.groupBy(F.col("batch_no").cast("int").alias("batch_no")).agg(
            F.count_if(is_failed).cast("int").alias("failed_attempts"),
            F.max(F.when(~is_failed, F.col("row_count"))).alias("batch_rows"),
        )

    def account(self) -> DataFrame:
        """Return one row per ingested file, with its ``loaded_rows`` across both tables and its batch's metrics."""
        lineage_dfs = (
            table.read("batch_no int, file_path string").select(_LINEAGE_COLUMNS)
            for table in (self.plate, self.reader)
        )
        counts = (
            union_tables(*lineage_dfs)
            .groupBy(_LINEAGE_COLUMNS)
            .agg(F.count("*").alias("loaded_rows"))
        )
        files = self.files.read("batch_no int, file_path string, size_bytes long").join(
            counts, _LINEAGE_COLUMNS, "left"
        )
        return lookup_join(
            files.fillna({"loaded_rows": 0}), self.batches(), ["batch_no"], "left"
        ).select(
            "file_path",
            "size_bytes",
            "loaded_rows",
            "batch_no",
            "failed_attempts",
            "batch_rows",
        )

    def _store(self, items: DataFrame, load_id: LoadId, run_at: datetime) -> int:
        batch_items = items.withColumn("batch_no", F.lit(get_batch_number(load_id)))
        valid_by_feed, quarantined = screen_items(
            batch_items, "file_path", also=["batch_no"]
        )
        rows_by_table = {
            table: with_load_time(
                valid_by_feed[feed.name].select(*_LINEAGE_COLUMNS, *feed.columns),
                run_at,
                feed.stamp_type,
            )
            for feed, table in ((PLATE, self.plate), (READER, self.reader))
        }
        rows_by_table |= {
            self.quarantine: quarantined,
            self.files: batch_items.select("batch_no", *FILE_VERSION_KEY).distinct(),
        }
        writes = (
            partial(rows_appended, table, rows, load_id)
            for table, rows in rows_by_table.items()
        )
        plate_count, reader_count, *_ = side_by_side(items.sparkSession, *writes)
        return plate_count + reader_count
