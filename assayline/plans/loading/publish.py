"""Publish the feeds as catalog tables that external tools can query without this library."""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.concurrency import side_by_side
from assayline.feeds import FEEDS, Feed
from assayline.operators.stacking import union_tables
from assayline.operators.validation import LOAD_TIME_COLUMN
from assayline.plans import DEFAULT_RUN_AT
from assayline.plans.loading.replace import replace_table
from assayline.plans.parsing.stored import SOURCE_ID, parsed_rows
from assayline.scratch import materialize, releasing_scratch, new_scratch_path
from assayline.sinks.catalog import BARCODE, NUM_BUCKETS, CatalogTable
from assayline.sinks.table import Table
from assayline.sources.tables import read_table
from assayline.storage import join


def read_published_rows(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Return each published row as delimited text, with ``feed_count``, the number of tables containing its barcode.

    Tables are read using only their catalog ``names`` and combined with bucketed joins. Rows with a null barcode
    bypass the joins because they would skew a single bucket.
    """

    def read_feed_rows(feed: Feed) -> DataFrame:
        df = spark.table(names[feed.name])
        joined = df.filter(F.col(BARCODE).isNotNull()).withColumn(
            "feed_count", F.lit(1)
        )
        for other_df in (
            spark.table(table_name)
            for feed_name, table_name in names.items()
            if feed_name != feed.name
        ):
            other_barcodes = (
                other_df.filter(F.col(BARCODE).isNotNull())
                .groupBy(BARCODE)
                .agg(F.lit(1).alias("found"))
            )
            joined = joined.join(other_barcodes, BARCODE, "left")
            joined = joined.withColumn(
                "feed_count", F.col("feed_count") + F.coalesce("found", F.lit(0))
            ).drop("found")
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit("(null)"))
            for name in feed.columns
        )
        return union_tables(
            joined,
            df.filter(F.col(BARCODE).isNull()).withColumn("feed_count", F.lit(0)),
        ).select(
            F.lit(feed.name).alias("feed"),
            BARCODE,
            F.concat_ws("|", *values).alias("row_text"),
            F.col(LOAD_TIME_COLUMN).cast("date").alias("loaded_on"),
            "feed_count",
        )

    return union_tables(*map(read_feed_rows, FEEDS))


def catalog_table_publish(
    spark: SparkSession,
    data_dir: str,
    names: Mapping[str, str] | None = None,
    location: str | None = None,
    buckets: int = NUM_BUCKETS,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Publish each feed's history as a catalog table, overwrite it with the valid new rows, and read it back by name.

    ``names`` maps feeds to table names. The tables and their quarantines are stored under ``location``. Both default
    to newly generated values, so existing tables are not affected.
    """
    names = names or {
        feed.name: f"{feed.name}_{uuid.uuid4().hex[:12]}" for feed in FEEDS
    }
    location = location or new_scratch_path(spark, "catalog")

    def publish_feed(feed: Feed) -> None:
        table = CatalogTable(
            spark, names[feed.name], join(location, feed.name), feed, buckets
        )
        table.replace(read_table(spark, data_dir, f"{feed.name}_history"))
        quarantine = Table(spark, join(location, "quarantine", feed.name))
        replace_table(
            materialize(parsed_rows(spark, data_dir, feed)),
            feed,
            SOURCE_ID,
            table,
            quarantine,
            run_at,
        )
        table.expire()

    with releasing_scratch():
        side_by_side(spark, *(partial(publish_feed, feed) for feed in FEEDS))
    return read_published_rows(spark, names)
