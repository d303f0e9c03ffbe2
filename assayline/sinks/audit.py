"""The audit table: one row per step per run, written when the step finishes."""

import logging
import threading
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayline.functions.paths import format_run_timestamp, timestamp_literal
from assayline.sinks.table import LoadId, Table

OK, EMPTY, FAILED = "ok", "empty", "failed"

_log = logging.getLogger(__name__)


def write_and_count(
    write_fn: Callable[[DataFrame], object], rows: DataFrame, only: Column | None = None
) -> int:
    """Write ``rows`` with ``write_fn`` and count them, or just those matching ``only``, without an extra Spark job.

    ``write_fn`` must not shuffle the rows, or tasks retried after an executor loss would double-count them.
    """
    observation = Observation()
    write_fn(
        rows.observe(
            observation,
            (F.count("*") if only is None else F.count_if(only)).alias("rows"),
        )
    )
    return observation.get["rows"]


def rows_appended(table: Table, rows: DataFrame, load_id: LoadId | None = None) -> int:
    """Append ``rows`` and return the row count.

    The data is only read back for counting if the table is partitioned or the load was already committed.
    """
    if table.partition_by or (load_id and table.has(load_id)):
        return table.append(rows, load_id).count()
    return write_and_count(lambda df: table.append(df, load_id), rows)


class AuditLog:
    """Runs the steps of one run and appends their outcomes to ``table``. Steps may run in parallel threads.

    Each entry in ``extra_columns``, such as ``batch_no``, is added to every audit row as a numeric column.
    """

    def __init__(self, table: Table, run_at: datetime, **extra_columns: int | None):
        self.table = table
        self.run_at = run_at
        self.run_id = uuid.uuid4().hex
        self.numbers = extra_columns
        self._lock = threading.Lock()

    def step(
        self, feed: str, step: str, action: Callable[[], int], essential: bool = True
    ) -> int:
        """Run ``action``, record the outcome and return its row count. Errors are re-raised only if ``essential``."""
        try:
            row_count = action()
        except Exception as error:
            self.failed(feed, step, f"{type(error).__name__}: {error}")
            if essential:
                raise
            _log.warning(
                "%s %s failed and the run goes on; the audit table has the error",
                feed,
                step,
            )
            return 0
        self.succeeded(feed, step, row_count)
        return row_count

    def succeeded(self, feed: str, step: str, row_count: int) -> None:
        self._record(
            feed, step, OK if row_count else EMPTY, row_count, f"{row_count} written"
        )

    def failed(self, feed: str, step: str, message: str) -> None:
        self._record(feed, step, FAILED, 0, message)

    def entries(self) -> DataFrame:
        """Return the audit rows for this run."""
        return self.table.read().filter(F.col("run_id") == self.run_id)

    def _record(
        self, feed: str, step: str, status: str, row_count: int, message: str
    ) -> None:
        run_at = timestamp_literal(self.run_at)
        entry = self.table.spark.range(1, numPartitions=1).select(
            F.lit(self.run_id).alias("run_id"),
            run_at.alias("run_at"),
            format_run_timestamp(run_at, "log").alias("run_stamp"),
            F.lit(feed).alias("feed"),
            F.lit(step).alias("step"),
            F.lit(status).alias("status"),
            F.lit(row_count).cast("long").alias("row_count"),
            F.lit(message).alias("message"),
            *(
                F.lit(value).cast("long").alias(name)
                for name, value in self.numbers.items()
            ),
        )
        with self._lock:
            self.table.append(entry)
