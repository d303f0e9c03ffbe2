"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, and its append mode duplicates rows when a
load is retried. Here every write goes to a new folder. Once the write completes, a small versioned commit
file lists the folders that now make up the table::

    plate/_commits/00000002.json
    plate/load=0-v2-3f2a.../run_month=2024-07/part-....parquet

Writes never delete files, so concurrent readers are unaffected. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline import storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOADS_PER_MERGE = 32


class LoadId(NamedTuple):
    """A load's sequence number within a ``job``. IDs from another ``origin``, such as a new checkpoint, conflict."""

    job: str
    number: int
    origin: str | None = None


class Table:
    """The table at ``path``, optionally partitioned by a low-cardinality column such as a month.

    Writes with a ``load_id`` are idempotent no matter how much later they are retried, because the table tracks
    each job's highest committed load number.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.partition_by = partition_by
        self._own_loads: set[str] = set()

    def exists(self) -> bool:
        return self._latest()["version"] > 0

    def next_load(self, job: str) -> LoadId:
        """Return the next uncommitted load ID for ``job``, numbered from 1, with this table as its origin."""
        table_id_path = storage.join(self.path, "_commits", "name")
        if not storage.exists(table_id_path):
            with storage.create_file(table_id_path) as sink:
                sink.write(uuid.uuid4().hex.encode())
        last_load = self._latest()["jobs"].get(job, {"number": 0})
        return LoadId(
            job, last_load["number"] + 1, storage.read_bytes(table_id_path).decode()
        )

    def has(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has already been committed."""
        last_load = self._latest()["jobs"].get(load_id.job)
        if last_load and last_load["origin"] != load_id.origin:
            raise ValueError(
                f"{self.path} is written by {load_id.job} {last_load['origin']}, not {load_id.origin}; "
                "go on with the earlier checkpoint, or start new tables with the new one"
            )
        return bool(last_load) and load_id.number <= last_load["number"]

    def read(
        self,
        schema: StructType | str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or only its ``partitions``. Given a ``schema``, a missing table reads as empty."""
        commit = self._latest()
        if commit["version"]:
            folders = [
                folder
                for folder in commit["folders"]
                if _matches_partitions(folder, partitions)
            ]
            return self._read(folders, StructType.fromJson(commit["schema"]))
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read([], schema)

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the distinct partition values in ``rows``, or ``None`` (all data) if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        values = (
            rows.select(F.col(self.partition_by).cast("string")).distinct().collect()
        )
        return {value or _NULL_PARTITION for (value,) in values}

    def replace(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the given ``partitions``, with ``rows`` and return the written rows."""
        return self._write(
            rows,
            load_id,
            keep=lambda folder: not _matches_partitions(folder, partitions),
        )

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> DataFrame:
        """Append ``rows`` to the table and return the written rows.

        Tiered compaction merges every 32 loads into one load of the next tier, so streaming writes leave few folders.
        """
        self._merge_loads()
        return self._write(rows, load_id, keep=lambda folder: True)

    def rewrite(
        self,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Rewrite the partitions that ``affected_rows`` belong to by applying ``transform`` to their current contents.

        Use this to merge or delete rows. Other partitions are neither read nor written.
        """
        affected_partitions = self.partitions_of(affected_rows)
        self.replace(
            transform(self.read(affected_rows.schema, affected_partitions)),
            load_id,
            affected_partitions,
        )

    def compact(self) -> None:
        """Compact the table into fewer, larger files."""
        self.replace(self.read().hint("rebalance"))

    def expire(self) -> list[str]:
        """Delete superseded folders written by this instance. Readers of earlier versions that use them will fail.

        Folders from other runs are never deleted. Those that are superseded are returned for a retention job to remove.
        """
        active_folders = set(self._latest()["folders"])
        active_loads = set(map(_get_load_folder, active_folders))
        all_loads = {
            entry.base_name
            for entry in storage.list_folder(self.path)
            if entry.base_name.startswith("load=")
        }
        superseded = (all_loads - active_loads) | (
            {folder for load in active_loads for folder in self._data_folders(load)}
            - active_folders
        )
        owned_folders = {
            folder
            for folder in superseded
            if _get_load_folder(folder) in self._own_loads
        }
        for folder in owned_folders:
            storage.remove_folder(storage.join(self.path, folder))
        return sorted(
            storage.join(self.path, folder) for folder in superseded - owned_folders
        )

    def _merge_loads(self) -> None:
        for tier in count():
            folders = {
                folder
                for folder in self._latest()["folders"]
                if folder.startswith(f"load={tier}-")
            }
            if len(set(map(_get_load_folder, folders))) < _LOADS_PER_MERGE:
                return
            merged = self._read(
                sorted(folders), StructType.fromJson(self._latest()["schema"])
            ).hint("rebalance")
            self._write(
                merged,
                None,
                keep=lambda folder, compacted=folders: folder not in compacted,
                tier=tier + 1,
            )

    def _write(
        self,
        rows: DataFrame,
        load_id: LoadId | None,
        keep: Callable[[str], bool],
        tier: int = 0,
    ) -> DataFrame:
        """Write and commit ``rows``, retaining the existing folders that satisfy ``keep``.

        Committed loads are skipped: retrying a job's latest load returns its stored rows, and retrying an older
        load returns an empty DataFrame.
        """
        commit = self._latest()
        if load_id and self.has(load_id):
            last_load = commit["jobs"][load_id.job]
            return self._read(
                (
                    self._data_folders(last_load["load"])
                    if last_load["number"] == load_id.number
                    else []
                ),
                rows.schema,
            )
        retained_folders = [folder for folder in commit["folders"] if keep(folder)]
        if (
            retained_folders
            and rows.schema.simpleString()
            != StructType.fromJson(commit["schema"]).simpleString()
        ):
            raise ValueError(
                f"{rows.schema.simpleString()} does not match the columns of {self.path}"
            )

        version = commit["version"] + 1
        load_folder = f"load={tier}-v{version}-{uuid.uuid4().hex[:12]}"
        writer = rows.write
        if self.partition_by:
            writer = rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        self._own_loads.add(load_folder)
        writer.parquet(storage.join(self.path, load_folder))
        new_folders = self._data_folders(load_folder)
        jobs = commit["jobs"]
        if load_id:
            jobs = jobs | {
                load_id.job: {
                    "number": load_id.number,
                    "origin": load_id.origin,
                    "load": load_folder,
                }
            }
        self._commit(
            {
                "version": version,
                "schema": rows.schema.jsonValue(),
                "folders": retained_folders + new_folders,
                "jobs": jobs,
            }
        )
        return self._read(new_folders, rows.schema)

    def _data_folders(self, load_folder: str) -> list[str]:
        if self.partition_by is None:
            return [load_folder]
        names = (
            entry.base_name
            for entry in storage.list_folder(storage.join(self.path, load_folder))
        )
        return sorted(
            f"{load_folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        )

    def _read(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        if not folders:
            # The filter tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        paths = (storage.join(self.path, folder) for folder in folders)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _latest(self) -> dict:
        """Return the latest commit. Versions are contiguous, so binary search avoids listing the commit files."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self._commit_path(version))

        upper_bound = next(1 << power for power in count() if is_missing(1 << power))
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version:
            return {"version": 0, "schema": None, "folders": [], "jobs": {}}
        return {"jobs": {}} | json.loads(storage.read_bytes(self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return storage.join(self.path, "_commits", f"{version:08d}.json")

    def _commit(self, commit: dict) -> None:
        path = self._commit_path(commit["version"])
        if storage.exists(path):
            raise RuntimeError(f"another writer changed {self.path} meanwhile")
        with storage.create_file(path) as sink:
            sink.write(json.dumps(commit).encode())


def _get_load_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _matches_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or unquote(folder.rpartition("=")[2]) in partitions
