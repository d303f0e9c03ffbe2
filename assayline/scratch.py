"""Intermediate results that outlive any executor, kept in the shared folder ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from assayline import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PENDING_CLEANUP: ContextVar[list[str]] = ContextVar("scratch tables to release")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return storage.qualify_path(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assayline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(
        get_shared_folder(spark), "assayline", f"{prefix}-{uuid.uuid4().hex}"
    )


def new_scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the enclosing :func:`releasing_scratch`, if any, exits."""
    path = new_scratch_path(spark, prefix)
    _PENDING_CLEANUP.get([]).append(path)
    return path


def materialize(
    rows: DataFrame, compression: str = "snappy", partition_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage. Unlike a checkpoint, a table also supports column pruning and gives
    the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scoped_scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, which is read from the Parquet footers."""
    materialized = materialize(rows)
    return materialized, materialized.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for multiple writes and unpersist on exit. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables and scoped scratch paths created within the block."""
    cleanup_paths: list[str] = []
    token = _PENDING_CLEANUP.set(cleanup_paths)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for path in cleanup_paths:
            storage.remove_folder(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
