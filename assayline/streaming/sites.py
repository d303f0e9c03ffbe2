"""A service that continuously loads each site's drop folders into that site's tables and workbook folder."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.concurrency import side_by_side
from assayline.feeds import INSTRUMENT_FEEDS, Feed
from assayline.operators.stacking import union_tables
from assayline.operators.validation import with_load_time
from assayline.plans.loading.screening import screen_items
from assayline.plans.parsing.instruments import feed_rows
from assayline.plans.parsing.routing import path_matches_feed
from assayline.sinks.archive import ARCHIVED
from assayline.sinks.audit import AuditLog, rows_appended
from assayline.sinks.database import Database, DatabaseTable
from assayline.sinks.site_tables import (
    DatabaseSiteTables,
    ParquetSiteTables,
    Site,
    is_placeholder,
)
from assayline.sinks.table import LoadId, Table
from assayline.sinks.workbooks import export_workbooks
from assayline.storage import join
from assayline.streaming.inbox import Clock, WatchedInbox


class SiteService:
    """Appends valid rows to ``<warehouse>/tables/<name>``, or to ``database`` if one is given.

    The quarantine, audit log and manifest are stored in the warehouse, as are workbooks for sites with no workbook
    folder. With ``placeholder``, a table holds one all-string row of spaces until it has valid rows. ``choices`` are
    additional :class:`WatchedInbox` options, such as ``batch_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sites: Sequence[Site],
        warehouse: str,
        archive_folder: str | None = None,
        placeholder: bool = False,
        database: Database | None = None,
        **choices,
    ):
        self.spark = spark
        self.sites = sites
        self.warehouse = warehouse
        if database:
            self.tables = DatabaseSiteTables(spark, sites, database, placeholder)
        else:
            self.tables = ParquetSiteTables(
                spark, sites, join(warehouse, "tables"), placeholder
            )
        self.inbox = WatchedInbox.under(
            warehouse, root, self.tables.folders, archive_folder, **choices
        )
        self.quarantine, self.audit = (
            Table(spark, join(warehouse, name)) for name in ("quarantine", "audit")
        )

    def table(self, site: Site, feed: Feed) -> Table | DatabaseTable:
        return self.tables.table(site, feed)

    def job(self, clock: Clock = datetime.now) -> DataStreamWriter:
        """Build a stream that loads and archives files in successive size-limited batches."""
        return self.inbox.job(self._store, clock, afterwards=self.tables.create_absent)

    def poll(self, run_at: datetime) -> None:
        """Load and archive the files currently in the drop folders, then create any missing tables."""
        self.inbox.poll(self._store, run_at)
        self.tables.create_absent()

    def status(self) -> DataFrame:
        """Return one row per site and feed, with counts from its table, the quarantine and the manifest."""
        schema = "site_code string, feed string, table_name string, table_rows long, is_placeholder boolean"
        status_dfs = (
            self._table_status(site, feed)
            for site in self.sites
            for feed in INSTRUMENT_FEEDS
        )
        quarantined = self.quarantine.read(
            "feed string, source string, record string"
        ).filter("record IS NOT NULL")
        manifest = self.inbox.archive.manifest.read(
            "file_path string, size_bytes long, load_status string"
        )
        feeds = F.explode(
            F.array(
                *(
                    F.when(path_matches_feed(feed), feed.name)
                    for feed in INSTRUMENT_FEEDS
                )
            )
        )
        archived = manifest.filter(F.col("load_status") == ARCHIVED).select(
            "file_path", feeds.alias("feed"), "size_bytes"
        )
        metrics = {
            "quarantined_rows": F.count_if(F.col("size_bytes").isNull()),
            "archived_files": F.count("size_bytes"),
            "archived_bytes": F.sum("size_bytes"),
        }
        events = self.tables.with_site(
            union_tables(
                archived, quarantined.select(F.col("source").alias("file_path"), "feed")
            )
        )
        counts = events.groupBy("site_code", "feed").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        table_status = union_tables(self.spark.createDataFrame([], schema), *status_dfs)
        return table_status.join(counts, ["site_code", "feed"], "left").fillna(
            0, list(metrics)
        )

    def _store(self, items: DataFrame, load_id: LoadId, run_at: datetime) -> int:
        audit, (valid_by_feed, quarantined) = AuditLog(
            self.audit, run_at
        ), screen_items(items, "file_path")

        def append_feed(feed: Feed) -> int:
            rows = with_load_time(
                self.tables.with_site(valid_by_feed[feed.name]), run_at, feed.stamp_type
            )
            return audit.step(
                feed.name, "table", lambda: self.tables.append(rows, feed, load_id)
            )

        def export_feed(feed: Feed) -> int:
            return audit.step(
                feed.name,
                "workbook",
                lambda: self._export(items, feed, load_id),
                essential=False,
            )

        def write_quarantine() -> int:
            return audit.step(
                "inbox",
                "quarantine",
                lambda: rows_appended(self.quarantine, quarantined, load_id),
            )

        steps = (
            partial(step, feed)
            for step in (append_feed, export_feed)
            for feed in INSTRUMENT_FEEDS
        )
        return sum(
            side_by_side(self.spark, *steps, write_quarantine)[: len(INSTRUMENT_FEEDS)]
        )

    def _export(self, items: DataFrame, feed: Feed, load_id: LoadId) -> int:
        rows = self.tables.with_site(feed_rows(items, feed))
        batch_folder = f"batch-{load_id.number:06d}"
        folders = {
            site.code: join(
                site.workbook_folder or join(self.warehouse, "workbooks", site.code),
                batch_folder,
            )
            for site in self.sites
        }
        workbooks = export_workbooks(
            rows, feed, "file_path", folders, series=F.col("site_code")
        )
        return workbooks.agg(F.sum("row_count")).first()[0] or 0

    def _table_status(self, site: Site, feed: Feed) -> DataFrame:
        rows = self.table(site, feed).read()
        return rows.select(
            F.lit(site.code).alias("site_code"),
            F.lit(feed.name).alias("feed"),
            F.lit(site.tables[feed.name]).alias("table_name"),
            F.count("*").alias("table_rows"),
            F.lit(is_placeholder(rows)).alias("is_placeholder"),
        )
