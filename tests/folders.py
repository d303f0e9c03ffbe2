"""Helpers for tests that use the local filesystem."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop(root: Path, files: dict[str, bytes]) -> str:
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def read_files_recursively(
    folder: str | Path, pattern: str = "*.*"
) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def folders(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(paths))).alias("folder_path")
    )
