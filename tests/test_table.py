from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from assayline import storage
from assayline.scratch import materialize, get_shared_folder
from assayline.sinks.table import LoadId, Table
from tests.builders import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table 5%"))


def test_replace_and_append(spark, table):
    assert not table.exists() and table.read("id long").isEmpty()
    table.replace(spark.range(5))
    previous_snapshot = table.read()
    table.replace(spark.range(10, 12))
    assert collect_sorted_rows(table.append(spark.range(1))) == [(0,)]
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (11,)]
    assert previous_snapshot.count() == 5


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_emptied_table_preserves_schema(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    df = spark.range(2).withColumn("day", F.current_date())
    table.replace(df)
    table.replace(df.filter("id < 0"))
    assert table.read().isEmpty() and table.read().dtypes == df.dtypes


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_preserves_existing_data(spark, table, write):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        write(
            table,
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "disk full").isNull()
            ),
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_with_load_id_is_idempotent(spark, table):
    load_id = table.next_load("nightly")
    table.append(spark.range(2), load_id)
    assert (
        collect_sorted_rows(table.append(spark.range(7), load_id))
        == collect_sorted_rows(table.read())
        == [(0,), (1,)]
    )
    assert [table.next_load(job).number for job in ("nightly", "other")] == [2, 1]
    with pytest.raises(ValueError, match="is written by nightly"):
        table.append(
            spark.range(7), Table(spark, f"{table.path} 2").next_load("nightly")
        )


def test_compaction_preserves_rows_and_load_history(spark, table):
    for number in (1, 2):
        table.append(spark.range(4), LoadId("nightly", number))
    table.compact()
    table.append(spark.range(4), LoadId("nightly", 2))
    assert table.read().count() == 8 and len(table.read().inputFiles()) == 1


def test_many_loads_stay_idempotent_and_are_auto_compacted(spark, table):
    for number in [*range(102), 0]:
        table.append(
            spark.range(number, number + 1, numPartitions=1), LoadId("stream", number)
        )
    assert collect_sorted_rows(table.read()) == [(number,) for number in range(102)]
    assert len(table.read().inputFiles()) < 10


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_expire_deletes_own_superseded_folders_and_only_reports_those_of_other_runs(
    spark, tmp_path, partition_by
):
    earlier_run, table = (Table(spark, str(tmp_path), partition_by) for _ in range(2))
    df = spark.range(6).withColumn("part", F.col("id") % 2)
    earlier_run.replace(df.filter("id = 5"))
    table.replace(df.filter("id < 4"))
    table.rewrite(df.filter("id = 2"), lambda current: current.filter("id != 2"))
    (retained_folder,) = table.expire()
    assert collect_sorted_rows(spark.read.parquet(retained_folder), "id") == [(5,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id") == [
        *collect_sorted_rows(table.read(), "id"),
        (5,),
    ]
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,), (3,)]


def test_mounted_folder_is_listed_lazily_without_file_metadata(tmp_path):
    for name in "abcd":
        (tmp_path / name).touch()
    (tmp_path / "e").mkdir()
    entries = storage.scan_folder(str(tmp_path))
    actual = [
        (entry.base_name, entry.type.name, entry.size)
        for entry in (next(entries), *entries)
    ]
    assert sorted(actual) == [
        *((name, "Unknown", None) for name in "abcd"),
        ("e", "Directory", None),
    ]


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="does not match"):
        table.append(spark.range(2).toDF("other"))


def test_rewrite_modifies_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="part")
    df = spark.createDataFrame(
        enumerate(["007", "a/b=c%", "a/b=c%", None, "2024-01"]), "n int, part string"
    )
    table.replace(df)
    files_before = set(table.read().inputFiles())
    table.rewrite(df.filter("n IN (1, 3)"), lambda current: current.filter("n = 2"))
    assert collect_sorted_rows(table.read()) == [
        (0, "007"),
        (2, "a/b=c%"),
        (4, "2024-01"),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_detects_concurrent_writer(spark, table, monkeypatch):
    stale = table._latest()
    table.append(spark.range(1))
    monkeypatch.setattr(table, "_latest", lambda: stale)
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(spark.range(1))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), storage.create_file(
        str(tmp_path / "book.xlsx")
    ) as sink:
        sink.write(b"half")
        sink.write(1 / 0)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("transfer", [storage.move, storage.copy])
def test_move_and_copy_never_overwrite(tmp_path, transfer):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        transfer(str(tmp_path / "a"), f"file://{tmp_path}/b")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["a", "b"]


def test_materialize_writes_to_shared_folder(spark):
    _, folder = storage.resolve_filesystem(get_shared_folder(spark))
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_configured_shared_folder():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)
