"""Backfill result history discarded by full-refresh loads, using the archived instrument files."""

from dataclasses import dataclass, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.concurrency import side_by_side
from assayline.feeds import PLATE, READER, TEXT_SUFFIX
from assayline.functions.values import format_year_month
from assayline.operators.keyed import filter_by_id_ranges
from assayline.operators.stacking import union_tables
from assayline.operators.validation import LOAD_TIME_COLUMN
from assayline.plans.loading.screening import screen_items
from assayline.plans.parsing.instruments import instrument_items
from assayline.plans.parsing.routing import with_suffix
from assayline.scratch import materialize, releasing_scratch, new_scratch_path
from assayline.sinks.archive import ARCHIVED
from assayline.sinks.table import Table
from assayline.sources.inbox import FILE_VERSION_KEY
from assayline.sources.tables import read_file_table, read_table
from assayline.storage import join

LOAD_MONTH = "load_month"


def get_archived_versions(manifest_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each archived text file version with its first load date and minimum ``file_id`` (null if missing)."""
    archived_df = with_suffix(manifest_df, TEXT_SUFFIX).filter(
        F.col("load_status") == ARCHIVED
    )
    first_loads_df = archived_df.groupBy(*FILE_VERSION_KEY).agg(
        F.min("run_at").cast("date").alias(LOAD_TIME_COLUMN)
    )
    return first_loads_df.join(
        files_df.groupBy(*FILE_VERSION_KEY).agg(F.min("file_id").alias("file_id")),
        list(FILE_VERSION_KEY),
        "left",
    )


@dataclass(frozen=True)
class Backfill:
    """Backfill target tables, partitioned by :data:`LOAD_MONTH`. ``restored`` and ``missing`` list file versions."""

    plate: Table
    reader: Table
    quarantine: Table
    restored: Table
    missing: Table

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "Backfill":
        return cls(
            *(
                Table(spark, join(base_dir, field.name), LOAD_MONTH)
                for field in fields(cls)
            )
        )

    def rebuild(
        self,
        manifest_df: DataFrame,
        files_df: DataFrame,
        first: date = date.min,
        last: date = date.max,
    ) -> None:
        """Overwrite rows with load dates from ``first`` to ``last`` inclusive, parsing only the files in that range.

        Dates that no longer have any file versions are cleared too, e.g. when an earlier load of a file is discovered.
        """
        in_date_range = F.col(LOAD_TIME_COLUMN).between(
            first.isoformat(), last.isoformat()
        )
        in_month_range = F.col(LOAD_MONTH).between(
            first.isoformat()[:7], last.isoformat()[:7]
        )

        def overwrite_date_range(table: Table, df: DataFrame) -> None:
            rebuilt_df = _with_load_month(df)
            months = new_months | table.partitions_of(
                table.read(rebuilt_df.schema).filter(in_month_range)
            )
            table.replace(
                union_tables(
                    rebuilt_df,
                    table.read(rebuilt_df.schema, months).filter(~in_date_range),
                ),
                partitions=months,
            )

        with releasing_scratch():
            versions_df = materialize(
                get_archived_versions(manifest_df, files_df).filter(in_date_range)
            )
            new_months = self.restored.partitions_of(_with_load_month(versions_df))
            restored_df = versions_df.dropna(subset="file_id")
            texts_df = filter_by_id_ranges(files_df, restored_df, "file_id").select(
                "file_id", "file_path", "file_text"
            )
            items_df = materialize(
                instrument_items(
                    texts_df.join(
                        restored_df.select("file_id", LOAD_TIME_COLUMN), "file_id"
                    )
                )
            )
            valid_by_feed, quarantined_df = screen_items(
                items_df, "file_id", also=[LOAD_TIME_COLUMN]
            )
            dfs_by_table = {
                self.plate: valid_by_feed[PLATE.name].select(*PLATE.types),
                self.reader: valid_by_feed[READER.name].select(*READER.types),
                self.quarantine: quarantined_df,
                self.restored: restored_df,
                self.missing: versions_df.filter("file_id IS NULL").drop("file_id"),
            }
            side_by_side(
                files_df.sparkSession,
                *(
                    partial(overwrite_date_range, *pair)
                    for pair in dfs_by_table.items()
                ),
            )

    def account(self) -> DataFrame:
        """Count file versions, missing versions and table rows for each load date."""
        schema = f"{LOAD_TIME_COLUMN} date, record string"
        dfs_by_metric = {
            "version_count": union_tables(
                self.restored.read(schema), self.missing.read(schema)
            ),
            "missing_count": self.missing.read(schema),
            "plate_rows": self.plate.read(schema),
            "reader_rows": self.reader.read(schema),
            "quarantined_rows": self.quarantine.read(schema).filter(
                "record IS NOT NULL"
            ),
        }
        tagged_df = union_tables(
            *(
                df.select(LOAD_TIME_COLUMN, F.lit(name).alias("figure"))
                for name, df in dfs_by_metric.items()
            )
        )
        return tagged_df.groupBy(LOAD_TIME_COLUMN).agg(
            *(F.count_if(F.col("figure") == name).alias(name) for name in dfs_by_metric)
        )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both result tables from the archive with their original load dates, and report missing files by date."""
    backfill = Backfill.under(spark, new_scratch_path(spark, "backfill"))
    backfill.rebuild(
        read_table(spark, data_dir, "load_manifest"), read_file_table(spark, data_dir)
    )
    return backfill.account()


def _with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_MONTH, format_year_month(F.col(LOAD_TIME_COLUMN)))
