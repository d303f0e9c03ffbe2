"""Per-batch audit logging for any stream. Row counts come from Spark's progress events, so no row is read twice."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from assayline.sinks.audit import AuditLog
from assayline.sinks.table import Table

_WRITTEN_METRIC = "written"
_FINAL_EVENTS_TIMEOUT_SECONDS = 300


def observe_written_rows(df: DataFrame) -> DataFrame:
    """Attach an observed metric that counts the rows written to the sink, for :func:`audited` to log."""
    return df.observe(_WRITTEN_METRIC, F.count("*").alias("rows"))


@contextmanager
def audited(
    writer: DataStreamWriter,
    feed: str,
    table: Table,
    clock: Callable[[], datetime] = datetime.now,
) -> Iterator[DataStreamWriter]:
    """Log each batch of ``writer``'s query and any error that ends it. Start and stop the query within the block.

    Each audit row has the :class:`AuditLog` columns plus ``batch_no``, which is null for a failure. The row count comes
    from :func:`observe_written_rows`, falling back to the batch's input row count. Spark reports a batch after
    committing it, so a process killed in between leaves that batch without an audit row.
    """
    listener = _BatchListener(f"{feed}_{uuid.uuid4().hex}", feed, table, clock)
    table.spark.streams.addListener(listener)
    try:
        yield writer.queryName(listener.query_name)
    finally:
        listener.caught_up.wait(_FINAL_EVENTS_TIMEOUT_SECONDS)
        table.spark.streams.removeListener(listener)


class _BatchListener(StreamingQueryListener):
    """Receives events for all streaming queries in the session and logs those for ``query_name``."""

    def __init__(
        self, query_name: str, feed: str, table: Table, clock: Callable[[], datetime]
    ):
        self.query_name = query_name
        self.feed = feed
        self.table = table
        self.clock = clock
        self.run_ids = set()
        self.caught_up = threading.Event()
        self.caught_up.set()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_ids.add(event.runId)
            self.caught_up.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # Spark also reports progress for idle triggers, which do not run a batch.
        if progress.runId in self.run_ids and "addBatch" in progress.durationMs:
            written_metric = progress.observedMetrics.get(_WRITTEN_METRIC)
            row_count = (
                written_metric["rows"] if written_metric else progress.numInputRows
            )
            AuditLog(self.table, self.clock(), batch_no=progress.batchId).succeeded(
                self.feed, "batch", row_count
            )

    def onQueryTerminated(self, event) -> None:
        try:
            if event.runId in self.run_ids and event.exception:
                AuditLog(self.table, self.clock(), batch_no=None).failed(
                    self.feed, "batch", event.exception
                )
        finally:
            self.run_ids.discard(event.runId)
            if not self.run_ids:
                self.caught_up.set()
