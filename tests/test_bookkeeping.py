"""Tests for bookkeeping optimizations: observed row counts, manifest Bloom filtering and distributed file listing."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from assayline import storage
from assayline.operators.bloom import bloom_filter_rows
from assayline.plans.loading.incremental import new_versions
from assayline.plans.loading.working_copy import scratch_table
from assayline.sinks.audit import rows_appended
from assayline.sinks.table import LoadId
from assayline.sources.inbox import list_inbox, modified_at
from tests import builders as make
from tests.builders import collect_sorted_rows
from tests.folders import drop, folders


def with_file_versions(ids_df):
    size = F.when(F.col("id") % 7 > 0, F.col("id"))
    columns = {
        "file_path": F.concat(F.lit("/in/"), F.col("id") % 10_007),
        "size_bytes": size,
        "file_id": F.col("id"),
    }
    return ids_df.withColumns(
        columns | {"modified_at": F.timestamp_seconds("id").cast("timestamp_ntz")}
    )


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_small_batch_shuffles_few_manifest_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    status = F.when(F.col("id") % 10 == 0, "failed").otherwise("archived")
    manifest_df = with_file_versions(spark.range(200_000)).withColumn(
        "load_status", status
    )
    result_df = new_versions(
        with_file_versions(spark.range(199_900, 200_100)), manifest_df
    )
    assert sorted(row.file_id for row in result_df.collect()) == [
        *range(199_900, 200_000, 10),
        *range(200_000, 200_100),
    ]
    assert 0 < shuffled_rows(result_df._jdf.queryExecution().executedPlan()) < 1000


@pytest.mark.parametrize(
    ("words", "most_by_chance"), [(1, 50_000), (256, 2500), (2000, 25)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_by_chance):
    key_columns = ["file_path", "size_bytes", "modified_at"]
    filtered_df = bloom_filter_rows(
        with_file_versions(spark.range(52_000)),
        with_file_versions(spark.range(2000)),
        key_columns,
        words,
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 2000), F.count_if(F.col("id") >= 2000)
    ).first()
    assert true_positives == 2000 and false_positives <= most_by_chance


def test_bloom_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        bloom_filter_rows(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_appended_rows_are_counted_in_write_job(spark):
    table = scratch_table(spark, "counted")
    sc = spark.sparkContext
    # Each task's first attempt fails partway through; the retry must not double-count its rows.
    attempt_number = F.udf(
        lambda: TaskContext.get().attemptNumber(), "int"
    ).asNondeterministic()
    df = spark.range(1000, numPartitions=4).filter(
        F.assert_true((F.col("id") % 250 < 200) | (attempt_number() > 0)).isNull()
    )
    sc.setJobGroup("counted", "")
    try:
        assert rows_appended(table, df, LoadId("test", 1)) == 1000
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) == 1
    assert rows_appended(table, df, LoadId("test", 1)) == 1000
    assert (
        rows_appended(table, df.filter(F.lit(False))) == 0
        and table.read().count() == 1000
    )


def test_listing_fetches_metadata_in_parallel_for_matching_files_only(
    spark, tmp_path, monkeypatch
):
    names = [f"in/{i}.{extension}" for i in range(200) for extension in ("txt", "bak")]
    root = drop(tmp_path / "drop", dict.fromkeys(names, b"abc"))
    log_dir = str(tmp_path)
    original_describe = storage.describe

    def describe_and_log(path):
        with open(f"{log_dir}/task-{TaskContext.get().partitionId()}", "a") as log:
            print(path, file=log)
        return original_describe(path)

    monkeypatch.setattr("assayline.sources.inbox.describe", describe_and_log)
    entries = (
        entry for entry in storage.list_folder(f"{root}/in") if entry.extension == "txt"
    )
    expected = sorted(
        (f"in/{entry.base_name}", entry.size, modified_at(entry)) for entry in entries
    )
    assert (
        collect_sorted_rows(list_inbox(folders(spark, "in"), ".txt", root)) == expected
    )
    paths_per_task = [
        re.findall(r"in/\d+\.\w+", log.read_text()) for log in tmp_path.glob("task-*")
    ]
    assert sorted(sum(paths_per_task, [])) == [path for path, *_ in expected]
    assert len(paths_per_task) >= min(spark.sparkContext.defaultParallelism, 4)
