"""Stateful result streams that retain their state indefinitely.

Late rows must never be dropped, so there is no watermark and the state grows with the data. Run these jobs
with the RocksDB state store, as :func:`assayline.session.build_session` does, to keep the state off the heap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.feeds import PLATE
from assayline.functions.values import barcode, call, stamp_day
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.streaming.audit import observe_written_rows

MATCH_DAYS = 7


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, so tasks deduplicate locally first.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(drop_local_duplicates, df.schema).dropDuplicates()


def write_distinct_results(deliveries: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append each distinct plate result to the Parquet folder ``out_dir`` once, even if it is redelivered."""
    return _to_parquet(
        deduplicate_stream(parse_plate_rows(deliveries).select(*PLATE.columns)), out_dir
    )


def match_plate_and_reader(
    wells: DataFrame, readings: DataFrame, out_dir: str, max_days: int = MATCH_DAYS
) -> DataStreamWriter:
    """Join each sample's plate and reader calls within ``max_days`` and append the pairs to ``out_dir`` as Parquet.

    The join key includes a date bucket, so events are only compared with others close in time and a hot barcode is
    spread across many tasks. Each reader event is replicated to the (at most two) buckets its date range overlaps.
    """

    def get_date_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (2 * max_days + 1))

    plate_events = _get_distinct_events(
        wells,
        barcode=barcode("patient_id"),
        assay=F.col("assay"),
        run_date=F.col("run_date"),
        plate_call=call("well_result"),
    )
    reader_events = _get_distinct_events(
        readings,
        barcode=barcode("sample_id"),
        read_on=stamp_day("read_date"),
        reader_call=call("cutoff_result"),
    )
    reader_buckets = F.array_distinct(
        F.array(
            get_date_bucket(F.date_sub("read_on", max_days)),
            get_date_bucket(F.date_add("read_on", max_days)),
        )
    )
    pairs = (
        plate_events.withColumn("stretch", get_date_bucket(F.col("run_date")))
        .join(
            reader_events.withColumn("stretch", F.explode(reader_buckets)),
            ["barcode", "stretch"],
        )
        .filter(F.abs(F.datediff("run_date", "read_on")) <= max_days)
        .drop("stretch")
        .withColumn("calls_agree", F.col("plate_call") == F.col("reader_call"))
    )
    return _to_parquet(pairs, out_dir)


def _get_distinct_events(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, drop rows containing nulls and deduplicate the stream."""
    return deduplicate_stream(df.withColumns(columns).select(*columns).dropna())


def _to_parquet(df: DataFrame, out_dir: str) -> DataStreamWriter:
    return (
        observe_written_rows(df).writeStream.format("parquet").option("path", out_dir)
    )
