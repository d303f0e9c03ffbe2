"""Broadcast, sampling and join helpers with bounded per-process cost, regardless of input size or skew."""

import math
import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.scratch import materialize

T = TypeVar("T")

MAX_MODEL_BYTES = 256 << 20
MAX_BROADCAST_KEYS = 500_000
_MAX_SALTS = 1024
_HASH_RANGE = 1 << 62


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model after checking its size. Tasks call the returned function to deserialise their own copy."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large to broadcast; lower its size parameter"
        )
    broadcast = spark.sparkContext.broadcast(payload)
    return lambda: pickle.loads(broadcast.value)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker.

    The object is cached in a broadcast variable, which a worker retains for the duration of a stage.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` fixed-width keys are within the limit; otherwise leave to a shuffle join."""
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def repartition_by_row_count(
    df: DataFrame, count: int, rows_per_task: int
) -> DataFrame:
    """Repartition based on the row ``count``, for small rows whose byte size is a poor proxy for compute cost."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, count // rows_per_task)
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``key`` hashes, regardless of partitioning, or all rows if fewer."""
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    oversample_fraction = (size + 8 * math.sqrt(size) + 32) / max(df.count(), 1)
    return (
        df.filter(key_hash < int(min(oversample_fraction, 1) * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(size)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left join ``df``, which may be skewed on the join key, to a ``lookup_df`` with one row per key.

    Each key's rows are spread over up to 1,024 salts by hashing ``salt_by``. A lookup row is replicated only for the
    salts that occur with its key, which avoids inflating rare keys. ``df`` is scanned twice and should be cheap to read.
    """
    salted_df = df.withColumn(
        "_slot",
        F.struct(key, F.pmod(F.xxhash64(salt_by), F.lit(_MAX_SALTS)).alias("salt")),
    )
    salted_keys_df = salted_df.select("_slot.*").distinct()
    replicated_df = (
        salted_keys_df.join(lookup_df, key)
        .withColumn("_slot", F.struct(key, "salt"))
        .drop(key, "salt")
    )
    return salted_df.join(replicated_df, "_slot", "left").drop("_slot")


def adaptive_salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Left join like :func:`salted_left_join`, for a ``lookup_df`` whose rows are too large to shuffle twice.

    Each key gets one salt per ``rows_per_salt`` rows, and its lookup row is replicated for each salt before the
    shuffle. Only the hashes of hot keys are broadcast; the rows per salt are increased if needed to bound their number.
    """
    num_salts = F.ceil(
        F.count("*") / max(rows_per_salt, df.count() // MAX_BROADCAST_KEYS)
    )
    hot_keys_df = materialize(
        df.groupBy(F.xxhash64(key).alias("_crowd"))
        .agg(num_salts.alias("_salts"))
        .filter("_salts > 1")
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_crowd", F.xxhash64(key)).join(
            F.broadcast(hot_keys_df), "_crowd", "left"
        )
        return (
            joined_df.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_crowd", "_salts")
        )

    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        add_salt(df, F.pmod(F.xxhash64(salt_by), "_salts"))
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )
