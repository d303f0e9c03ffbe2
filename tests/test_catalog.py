"""Tests for tables in the Spark session catalog, which requires no external metastore."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayline import cli
from assayline.feeds import FEEDS, PLATE
from assayline.operators.stacking import placeholder_row
from assayline.plans.loading.publish import catalog_table_publish
from assayline.sinks.catalog import CatalogTable, write_bucketed
from assayline.sinks.table import Table
from tests import builders as make
from tests.awkward_data import make_edge_case_tables
from tests.builders import code, create_df, collect_sorted_rows
from tests.folders import drop


def unique_table_name() -> str:
    return f"wells_{uuid.uuid4().hex}"


def create_wells_df(spark, *sample_ids):
    return create_df(spark, "plate_history", map(make.loaded_well, sample_ids))


def query_table(spark, table_name):
    return collect_sorted_rows(
        spark.sql(f"SELECT patient_id, barcode FROM {table_name}")
    )


@pytest.fixture
def table(spark, tmp_path):
    return CatalogTable(
        spark, unique_table_name(), str(tmp_path / "lab's 5% share"), PLATE, buckets=4
    )


def test_only_latest_load_is_visible_by_name_or_location(spark, table):
    table.replace(create_wells_df(spark, code(9)))
    reopened_table = CatalogTable(spark, table.name, table.folder, PLATE, buckets=4)
    reopened_table.replace(create_wells_df(spark, code(8)))
    reopened_table.replace(
        create_wells_df(spark, " s000000001", " s000000001", "NC", None)
    )
    assert query_table(spark, table.name) == [
        (None, None),
        *[(" s000000001", code(1))] * 2,
        ("NC", None),
    ]
    assert collect_sorted_rows(spark.table(table.name), "run_date")[0] == (
        date(2024, 1, 2),
    )

    (previous_run_location,) = reopened_table.expire()
    (location,) = set(map(str, Path(table.folder).glob("load-*"))) - {
        previous_run_location
    }
    assert (
        len(pq.read_table(location)) == 4 and len(query_table(spark, table.name)) == 4
    )


def test_failed_write_preserves_data_and_leaves_no_orphan_table(spark, table):
    table.replace(create_wells_df(spark, code(1)))
    tables_before = collect_sorted_rows(spark.sql("SHOW TABLES"))
    with pytest.raises(Exception, match="no room"):
        table.replace(
            create_wells_df(spark, code(2)).withColumn(
                "od", F.raise_error("no room").cast("string")
            )
        )
    assert table.expire() == []
    assert (
        query_table(spark, table.name) == [(code(1), code(1))]
        and collect_sorted_rows(spark.sql("SHOW TABLES")) == tables_before
    )


def test_rejected_bucket_count_change_preserves_existing_table(
    spark, table, monkeypatch
):
    def reject_rebucketing(statement, original_sql=spark.sql):
        if "INTO 8 BUCKETS" in statement:
            raise RuntimeError("the catalog refuses")
        return original_sql(statement)

    table.replace(create_wells_df(spark, code(1)))
    monkeypatch.setattr(spark, "sql", reject_rebucketing)
    rebucketed_table = CatalogTable(spark, table.name, table.folder, PLATE, buckets=8)
    with pytest.raises(RuntimeError, match="the catalog refuses"):
        rebucketed_table.replace(create_wells_df(spark, code(2)))
    assert rebucketed_table.expire() == [] and query_table(spark, table.name) == [
        (code(1), code(1))
    ]
    assert collect_sorted_rows(
        table.replace(create_wells_df(spark, code(3))), "barcode"
    ) == [(code(3),)]


def test_schema_adapts_to_placeholder_and_is_preserved_for_empty_input(spark, table):
    assert collect_sorted_rows(
        table.replace(placeholder_row(create_wells_df(spark)))
    ) == [(*[" "] * 12, None)]
    assert table.replace(create_wells_df(spark)).dtypes == [
        *PLATE.types.items(),
        ("barcode", "string"),
    ]
    assert table.read().isEmpty()


def test_table_can_be_recreated_from_stored_ddl(spark, table):
    table.replace(create_wells_df(spark, code(1)))
    table.replace(create_wells_df(spark, code(2)))
    spark.sql(f"DROP TABLE {table.name}")
    spark.sql(Path(table.folder, "_table.sql").read_text())
    assert query_table(spark, table.name) == [(code(2), code(2))]


def test_replace_rejects_table_created_by_another_writer(spark, table):
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not published by this library"):
        table.replace(create_wells_df(spark, code(1)))
    assert table.read().count() == 3


def test_only_skewed_buckets_are_written_by_multiple_tasks(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id"))
    )
    assert (
        write_bucketed(skewed_df, str(tmp_path / "rows"), ["key"], 16).count() == 90_000
    )
    file_counts = sorted(
        len(list(tmp_path.glob(f"rows/*_{bucket:05d}.*.parquet")))
        for bucket in range(16)
    )
    assert file_counts[-1] > 2 and file_counts[:12] == [1] * 12


def test_published_feeds_join_without_shuffle_and_publish_is_idempotent(
    spark, settings, tables, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = tables(**make_edge_case_tables())
    table_names = {feed.name: unique_table_name() for feed in FEEDS}
    initial_rows = collect_sorted_rows(
        catalog_table_publish(spark, data_dir, table_names, str(tmp_path), buckets=2)
    )
    republished_df = catalog_table_publish(
        spark, data_dir, table_names, str(tmp_path), buckets=3
    )
    joined_df = spark.sql(
        "SELECT barcode FROM {plate} JOIN {reader} USING (barcode)".format(
            **table_names
        )
    )
    plate_barcodes, reader_barcodes = (
        {row[1] for row in initial_rows if row[0] == feed} - {None}
        for feed in ("plate", "reader")
    )
    assert (
        collect_sorted_rows(republished_df) == initial_rows
        and {barcode for (barcode,) in joined_df.collect()}
        == plate_barcodes & reader_barcodes
        != set()
    )
    for result_df in (republished_df, joined_df):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert (
        not Table(spark, f"{tmp_path}/quarantine/plate")
        .read()
        .filter("reason LIKE '%too_long%'")
        .isEmpty()
    )


def test_cli_inbox_run_publishes_to_catalog(spark, tmp_path):
    root = drop(
        tmp_path / "drop",
        {"Evolis/a.txt": make.plate_report(make.well_line(1)).encode()},
    )
    table_name = unique_table_name()
    options = f"--folders Evolis --out {tmp_path}/out --catalog-buckets 2 --plate-table {table_name} --reader-table {table_name}_2"
    cli.main(["instruments", "--root", root, *options.split()])
    assert (
        query_table(spark, table_name) == [(code(1), code(1))]
        and spark.table(f"{table_name}_2").isEmpty()
    )
