"""Structured Streaming source that reads drop folders in size-limited micro-batches.

Spark's built-in file source is unsuitable here. It skips empty files and names starting with ``_`` or ``.``, and it
tracks files by path, so it misses new files that reuse a name and retains every name indefinitely.

This source treats the folders as a queue drained by the consumer. For each micro-batch, it resumes scanning until the
byte limit is reached and persists the file list as a *claim*, split into one manifest per input partition. Each offset
identifies a claim, so a replayed batch reads the same files. No new claim is created until the consumer releases the
previous one, and the consumer must move the claimed files out of the folders before its batch ends.
"""

import json
import math
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from assayline import storage
from assayline.sources.inbox import (
    FILE_SCHEMA,
    LISTING_ARROW_SCHEMA,
    LISTING_SCHEMA,
    read_listed_files,
    list_matching_entries,
    with_file_metadata,
)

BATCH_BYTES = 16 << 30

_PORTION_BYTES, _PORTION_FILES = 64 << 20, 1000
_NO_CLAIM = {"claim": 0, "id": None}


@dataclass(frozen=True)
class ClaimStore:
    """Stores a stream's latest claim in a folder that executors can read."""

    folder: str

    def latest(self) -> dict:
        """Return the claim's ``offset``, partition count (``portions``, 0 once released) and ``largest`` file size."""
        if not storage.exists(self._path):
            return {"offset": _NO_CLAIM, "portions": 0, "largest": 0}
        return json.loads(storage.read_bytes(self._path))

    def is_open(self) -> bool:
        return self.latest()["portions"] > 0

    def make(self, partitions: Iterable[list[dict]]) -> bool:
        """Create a claim for the partitioned files and return whether any files were claimed."""
        offset = {"claim": self.latest()["offset"]["claim"] + 1, "id": uuid.uuid4().hex}
        num_partitions = 0
        max_file_bytes = 0
        for files in partitions:
            with storage.create_file(self.portion(offset, num_partitions)) as sink:
                pq.write_table(pa.Table.from_pylist(files, LISTING_ARROW_SCHEMA), sink)
            num_partitions = num_partitions + 1
            max_file_bytes = max(
                max_file_bytes, *(file["size_bytes"] for file in files)
            )
        if num_partitions:
            self._store(
                {
                    "offset": offset,
                    "portions": num_partitions,
                    "largest": max_file_bytes,
                }
            )
        return num_partitions > 0

    def release(self) -> None:
        """Release the latest claim so that its files are not read again."""
        self._store(self.latest() | {"portions": 0})

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return the open claim's file listing, without file content."""
        return spark.read.schema(LISTING_SCHEMA).parquet(
            self.folder_of(self.latest()["offset"])
        )

    def folder_of(self, offset: dict) -> str:
        return storage.join(self.folder, "{claim:08d}-{id}".format(**offset))

    def portion(self, offset: dict, index: int) -> str:
        return storage.join(self.folder_of(offset), f"{index}.parquet")

    @property
    def _path(self) -> str:
        return storage.join(self.folder, "latest.json")

    def _store(self, claim: dict) -> None:
        with storage.create_file(self._path) as sink:
            sink.write(json.dumps(claim).encode())


@dataclass(frozen=True)
class WatchConfig:
    """Selects files ending in ``suffix`` directly inside ``folders`` (slash-terminated paths relative to ``root``)."""

    root: str
    folders: Sequence[str]
    suffix: str
    recursive: bool = False
    batch_bytes: int = BATCH_BYTES
    """Micro-batch size limit. Files are added until the next would not fit; only a single-file batch can exceed it."""
    content_bytes: float = math.inf
    """Files larger than this are emitted with null content and must be read separately by the consumer."""


def stream_inbox(
    spark: SparkSession, watch: WatchConfig, claims: ClaimStore
) -> DataFrame:
    """Return a stream of the watched files with the same schema as :func:`~assayline.sources.inbox.read_inbox`."""
    if watch.batch_bytes < 0:
        raise ValueError("the byte budget of a batch cannot be negative")
    spark.dataSource.register(InboxSource)
    options = {"watch": json.dumps(asdict(watch)), "claims": claims.folder}
    return spark.readStream.load(
        format=InboxSource.name(),
        tasks=spark.sparkContext.defaultParallelism,
        **options,
    )


class InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "assayline_inbox"

    def schema(self) -> str:
        return FILE_SCHEMA

    def streamReader(self, schema) -> "InboxReader":
        watch = WatchConfig(**json.loads(self.options["watch"]))
        return InboxReader(
            watch, ClaimStore(self.options["claims"]), int(self.options["tasks"])
        )


class InboxReader(DataSourceStreamReader):
    """Stream reader that resumes its scan across batches, so each folder is listed once per scan and none starves."""

    def __init__(self, watch: WatchConfig, claims: ClaimStore, tasks: int):
        self.watch = watch
        self.claims = claims
        self.tasks = tasks
        self._walk: Iterator[dict] | None = None
        self._next_file: dict | None = None
        self._own_claims: deque[dict] = deque()

    def initialOffset(self) -> dict:
        return _NO_CLAIM

    def latestOffset(self) -> dict:
        if not self.claims.is_open() and self.claims.make(
            self._portions(self._batch())
        ):
            self._own_claims.append(self.claims.latest()["offset"])
        return self.claims.latest()["offset"]

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        claim = self.claims.latest()
        num_partitions = claim["portions"] if claim["offset"] == end else 0
        return [
            InputPartition(self.claims.portion(end, index))
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with storage.open_file(partition.value) as manifest:
            yield from read_listed_files(
                self.watch.root,
                pq.ParquetFile(manifest).iter_batches(),
                self.watch.content_bytes,
            )

    def commit(self, end: dict) -> None:
        """Delete the manifests of all but this reader's latest claim. The earlier claims are already released."""
        while len(self._own_claims) > 1:
            storage.remove_folder(self.claims.folder_of(self._own_claims.popleft()))

    def _batch(self) -> Iterator[dict]:
        if self._next_file is None:
            self._walk = self._waiting_files()
            self._next_file = next(self._walk, None)
        total_bytes, is_first = 0, True
        while (file := self._next_file) and (
            is_first or total_bytes + file["size_bytes"] <= self.watch.batch_bytes
        ):
            yield file
            total_bytes = total_bytes + file["size_bytes"]
            is_first = False
            self._next_file = next(self._walk, None)

    def _waiting_files(self) -> Iterator[dict]:
        root = self.watch.root
        folders = deque(dict.fromkeys(self.watch.folders))
        while folders:
            entries = list_matching_entries(
                root, folders.popleft(), self.watch.suffix, self.watch.recursive
            )
            for entry in with_file_metadata(root, entries):
                if entry["size_bytes"] is None:
                    folders.append(entry["file_path"])
                else:
                    yield entry

    def _portions(self, files: Iterator[dict]) -> Iterator[list[dict]]:
        """Partition files round-robin so that even small batches use all tasks. Yield partitions as they fill up."""
        buckets = [[] for _ in range(self.tasks)]
        bucket_bytes = [0] * self.tasks
        for index, file in zip(cycle(range(self.tasks)), files):
            buckets[index].append(file)
            bucket_bytes[index] += file["size_bytes"]
            if (
                bucket_bytes[index] >= _PORTION_BYTES
                or len(buckets[index]) == _PORTION_FILES
            ):
                yield buckets[index]
                buckets[index], bucket_bytes[index] = [], 0
        yield from filter(None, buckets)
