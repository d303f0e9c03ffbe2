"""Builders for small test corpora. All texts, in all languages, are synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ko ri tu ma nen sa lä yö".split(),
    "south": "el la do ción mi ar es bo ña".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score",
    "verdict",
    "own",
    "row",
    "key",
    "found",
    "spans",
    "kept",
    "fingerprint",
    "component_id",
    "toxic",
    "trains",
    "block",
    "leaf",
    "shard",
    "host",
    "path",
    "rule",
    "part",
    "n_turns",
    "copies",
    "length",
    "outcome",
    "_slot",
    "a.b",
    "vector",
    "sketch",
    "cluster",
    "distance",
    "bits",
    "norm",
    "bands",
    "rank",
    "scan",
    "labels",
    "findings",
    "lot",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def random_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
