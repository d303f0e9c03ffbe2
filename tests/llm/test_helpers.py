import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayline.llm import bounded
from assayline.llm.texts import NON_WHITESPACE, batch_slices, split_words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df

TEXTS = st.lists(st.none() | st.text("aé😀 \n\x0b\x00\xa0", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], NON_WHITESPACE
    )
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_batch_slices_cover_all_texts_in_order(texts):
    assert [
        text
        for batch_slice in batch_slices(pa.array(texts, pa.string()), 10)
        for text in texts[batch_slice]
    ] == texts


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        bounded.share(spark, "x" * 101)


def test_sample_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            bounded.bounded_sample(spark.range(5000, numPartitions=n), "id", 40)
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") > 1, "hot").when(F.col("id") == 1, "unknown")
    )
    joined_df = bounded.salted_left_join(
        skewed_df,
        create_df(spark, [("hot", 7), ("idle", 8)], "key string, value int"),
        "key",
        "id",
    )
    assert collect_sorted_rows(joined_df.groupBy("key", "value").count()) == [
        (None, None, 1),
        ("hot", 7, 2998),
        ("unknown", None, 1),
    ]
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1300
    )


@pytest.mark.parametrize(("broadcast_keys", "rows_per_salt"), [(1000, 50), (60, 1)])
def test_adaptive_salted_join_distributes_hot_key_and_preserves_rows(
    spark, settings, monkeypatch, broadcast_keys, rows_per_salt
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", broadcast_keys)
    skewed_df = spark.range(3000).withColumn(
        "key", F.get(F.lit([None, "unknown", "rare", "hot"]), F.least("id", F.lit(3)))
    )
    lookup_df = create_df(
        spark, [("hot", 7), ("rare", 8), ("idle", 9)], "key string, value int"
    )
    joined_df = bounded.adaptive_salted_left_join(
        skewed_df, lookup_df, "key", "id", rows_per_salt
    )
    assert joined_df.columns == ["key", "id", "value"]
    assert collect_sorted_rows(joined_df.groupBy("key", "value").count()) == [
        (None, None, 1),
        ("hot", 7, 2997),
        ("rare", 8, 1),
        ("unknown", None, 1),
    ]
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )
