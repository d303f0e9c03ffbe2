"""Reprocess quarantined rows after manual correction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.concurrency import side_by_side
from assayline.feeds import FEEDS, FORM_REQUIRED_COLUMN, Feed
from assayline.functions.paths import timestamp_literal
from assayline.operators.keyed import get_max_row_per_key
from assayline.operators.stacking import union_tables
from assayline.operators.validation import Field, conform_schema
from assayline.plans import DEFAULT_RUN_AT
from assayline.plans.loading.feed_load import table_rows
from assayline.plans.loading.working_copy import scratch_table, working_copy
from assayline.scratch import materialize, releasing_scratch
from assayline.sinks.table import Table
from assayline.sources.tables import read_table

MALFORMED = "malformed"


def apply_corrections(entries_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Apply the latest correction per column to each entry's ``row_values``, then revalidate.

    ``reason`` names the first invalid column, or is null if the entry is valid. Entries with an unknown feed or the
    wrong number of values are marked ``malformed`` and left unchanged.
    """
    known_corrections_df = corrections_df.filter(
        F.col("column_name").isin([name for feed in FEEDS for name in feed.columns])
    )
    latest_df = get_max_row_per_key(
        known_corrections_df,
        ["entry_id", "column_name"],
        ["corrected_at", "correction_id"],
    )
    edits = F.map_from_entries(
        F.collect_list(F.struct("column_name", "new_value"))
    ).alias("edits")
    joined_df = materialize(
        entries_df.join(latest_df.groupBy("entry_id").agg(edits), "entry_id", "left")
    )

    def correct_and_validate(feed: Feed) -> DataFrame:
        values = (
            F.when(F.map_contains_key("edits", name), F.col("edits")[name]).otherwise(
                F.get("row_values", index)
            )
            for index, name in enumerate(feed.columns)
        )
        expanded_df = _expand_row_values(
            joined_df.filter(_matches_feed(feed)).withColumn(
                "row_values", F.array(*values)
            ),
            feed,
        )
        return expanded_df.withColumn(
            "reason",
            F.coalesce(
                *(F.when(_is_invalid(field), field.name) for field in feed.fields)
            ),
        )

    malformed_df = joined_df.filter(~F.greatest(*map(_matches_feed, FEEDS))).withColumn(
        "reason", F.lit(MALFORMED)
    )
    return union_tables(malformed_df, *map(correct_and_validate, FEEDS)).select(
        *entries_df.drop("reason").columns, "reason"
    )


@dataclass(frozen=True)
class QuarantineReplay:
    """Moves entries from ``quarantine`` to their feed's table, exactly once, and logs them in ``released``.

    A replay first stages its validation results in ``judged``. Every write is tagged with the replay's load ID and
    the quarantine is updated last, so after a failure at any point the next call resumes with the same entries.
    """

    quarantine: Table
    tables: Mapping[str, Table]
    judged: Table
    released: Table

    def run(self, corrections_df: DataFrame, run_at: datetime) -> None:
        load_id = self.quarantine.next_load("replay")
        with releasing_scratch():
            staged_df = self.judged.replace(
                apply_corrections(self.quarantine.read(), corrections_df), load_id
            )
        valid_df = staged_df.filter("reason IS NULL")

        def load_feed(feed: Feed) -> None:
            typed_df = conform_schema(
                _expand_row_values(valid_df.filter(F.col("feed") == feed.name), feed),
                feed.fields,
            ).valid
            self.tables[feed.name].append(table_rows(typed_df, feed, run_at), load_id)

        side_by_side(
            corrections_df.sparkSession, *(partial(load_feed, feed) for feed in FEEDS)
        )
        self.released.append(
            valid_df.withColumn("replay_no", F.lit(load_id.number)), load_id
        )
        self.quarantine.replace(staged_df.filter("reason IS NOT NULL"), load_id)

    def account(self) -> DataFrame:
        """Report each entry's replay number or rejection reason, with the row count of its feed's table."""
        row_count = F.count("*").alias("table_rows")
        counts_df = union_tables(
            *(
                table.read().select(F.lit(feed).alias("feed"), row_count)
                for feed, table in self.tables.items()
            )
        )
        row_text = F.array_join("row_values", "|", "(null)").alias("row_text")
        entries_df = union_tables(self.released.read(), self.quarantine.read()).join(
            F.broadcast(counts_df), "feed", "left"
        )
        return entries_df.select(
            "entry_id", "feed", "replay_no", "reason", row_text, "table_rows"
        )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    correction_cutoffs: Sequence[datetime | None] = (datetime(2024, 6, 1), None),
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load quarantined rows that are valid after correction, and report the outcome of every entry.

    Runs one replay per cutoff in ``correction_cutoffs``, using the corrections made before it, or all if ``None``.
    """
    table_names = ["quarantined_rows", *(f"{feed.name}_history" for feed in FEEDS)]
    quarantine, *history_tables = side_by_side(
        spark,
        *(
            partial(working_copy, read_table(spark, data_dir, name))
            for name in table_names
        ),
    )
    tables = {feed.name: table for feed, table in zip(FEEDS, history_tables)}
    replay = QuarantineReplay(
        quarantine,
        tables,
        scratch_table(spark, "judged"),
        scratch_table(spark, "released"),
    )
    corrections_df = read_table(spark, data_dir, "corrections")
    for cutoff in correction_cutoffs:
        replay.run(
            (
                corrections_df.filter(F.col("corrected_at") < timestamp_literal(cutoff))
                if cutoff
                else corrections_df
            ),
            run_at,
        )
    return replay.account()


def _matches_feed(feed: Feed) -> Column:
    return F.col("feed").eqNullSafe(feed.name) & F.array_size("row_values").eqNullSafe(
        len(feed.fields)
    )


def _expand_row_values(entries_df: DataFrame, feed: Feed) -> DataFrame:
    return entries_df.withColumns(
        {name: F.get("row_values", index) for index, name in enumerate(feed.columns)}
    )


def _is_invalid(field: Field) -> Column:
    return field.fault().isNotNull() | (
        F.col(field.name).isNull() & F.lit(field.name == FORM_REQUIRED_COLUMN)
    )
