"""Detect and remove benchmark contamination in training documents.

Texts are tokenised into words: A-Z is lower-cased, and non-alphanumeric ASCII characters are delimiters. Benchmark
items are compiled into a generalised suffix automaton. Streaming a document's words through it gives the longest match
with any item ending at each word. The corpus is scanned in place, without a shuffle.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline import storage
from assayline.llm.bounded import broadcast_if_small
from assayline.llm.suffix_automaton import SuffixAutomaton
from assayline.llm.texts import (
    WordBatch,
    byte_class,
    run_starts,
    split_words,
    struct_array,
    text_udf,
)
from assayline.operators.ordering import scan, position_bucket, sum_before
from assayline.operators.stacking import union_tables
from assayline.scratch import (
    materialize,
    materialize_with_count,
    new_scoped_scratch_path,
)

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = (
    f"n_words long, longest_match long, spans {_SPANS_SCHEMA}, item_ids array<string>"
)
_EMPTY_ITEMS = pa.schema({"item_id": pa.string(), "text": pa.string()}).empty_table()


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: ``words`` words or the fraction ``coverage`` of an item, whichever is smaller."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_words: int) -> int:
        return max(1, min(self.words, math.ceil(self.coverage * item_words)))


class _Matcher:
    """Suffix automaton for a shard of items, with the windows (shortest qualifying matches) ending in each state."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        words = _tokenize(items["text"].combine_chunks())
        self.vocabulary, symbols = words.encode()
        sequences = [part.tolist() for part in np.split(symbols, words.bounds[1:-1])]
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.windows: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        self.shortest = limits.words
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence:
                window = limits.window(len(sequence)), item_id
                self.shortest = min(self.shortest, window[0])
                for state in set(automaton.window_states(sequence, window[0])):
                    self.windows[state].append(window)
        # For each state, the nearest state on its suffix-link chain that has windows, or 0 if there is none.
        self.nearest = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.depth.__getitem__
        ):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[automaton.link[state]]
            )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        spans = [[] for _ in range(len(texts))]
        item_ids = [set() for _ in range(len(texts))]
        longest = np.zeros(len(texts), np.int64)
        for text_idx, offset, symbols in self._known_runs(words):
            for end, length, state in self.automaton.stream(symbols, self.shortest):
                if windows := list(self._windows_within(state, length)):
                    sizes, ids = zip(*windows)
                    _add_span(spans[text_idx], offset + end - max(sizes), offset + end)
                    item_ids[text_idx].update(ids)
                    longest[text_idx] = max(longest[text_idx], length)
        span_offsets = [
            [_locate_span(words, i, *span) for span in text_spans]
            for i, text_spans in enumerate(spans)
        ]
        return struct_array(
            n_words=np.diff(words.bounds),
            longest_match=longest,
            spans=pa.array(
                span_offsets,
                pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])),
            ),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )

    def _known_runs(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of in-vocabulary words long enough to hold a window; any other word resets the automaton."""
        distinct, indices = words.encode()
        symbols = (
            pc.index_in(distinct, self.vocabulary).fill_null(-1).to_numpy()[indices]
        )
        text_indices = np.where(symbols < 0, -1, words.owners())
        starts = run_starts(text_indices)
        sizes = np.diff(starts, append=len(symbols))
        is_candidate = (text_indices[starts] >= 0) & (sizes >= self.shortest)
        for start, size in zip(
            starts[is_candidate].tolist(), sizes[is_candidate].tolist()
        ):
            yield text_indices[start], start, symbols[start : start + size].tolist()

    def _windows_within(
        self, state: int, length: int
    ) -> Iterator[tuple[int, str | None]]:
        while state := self.nearest[state]:
            yield from (window for window in self.windows[state] if window[0] <= length)
            state = self.automaton.link[state]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Sharded benchmark automata, loaded by tasks from shared storage. Each shard requires one corpus scan."""

    shards: list[Callable[[], _Matcher]]


def index_benchmark(
    items: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = 2 << 20,
) -> BenchmarkIndex:
    """Index the ``text`` of all items, in shards of ``shard_bytes`` of text plus at most one item.

    Tasks build the shards in parallel and write them to shared storage; only their paths are collected. The shard size
    bounds memory per process, at about 100 times that size, and does not affect results. Items without words match
    nothing, duplicate items count once, and an item with a null ``item_id`` matches but is omitted from ``item_ids``.
    """
    size = F.octet_length("text")
    distinct = materialize(
        items.select(F.col("item_id").cast("string"), "text")
        .filter(size > 0)
        .distinct()
    )
    total_bytes = distinct.agg(F.sum(size)).first()[0] or 0
    sharded = distinct.withColumn("shard", F.lit(0))
    if total_bytes > shard_bytes:
        with_offsets = materialize(
            scan(distinct, [], ["item_id", "text"], before=sum_before(size))
        )
        sharded = with_offsets.select(
            "item_id", "text", position_bucket("before", shard_bytes).alias("shard")
        )
    index_dir = new_scoped_scratch_path(items.sparkSession, "automata")

    def build_shard(shard: pa.Table) -> pa.Table:
        path = storage.join(index_dir, f"{shard['shard'][0].as_py()}.pickle")
        with storage.create_file(path) as sink:
            sink.write(cloudpickle.dumps(_Matcher(shard, limits)))
        return pa.table({"path": [path]})

    # Set the partition count explicitly: shards are small, so AQE would coalesce many of them into one task.
    repartitioned = sharded.repartition(total_bytes // shard_bytes + 1, "shard")
    path_rows = sorted(
        repartitioned.groupBy("shard")
        .applyInArrow(build_shard, "path string")
        .collect()
    )
    shards = [partial(_load_matcher, path) for (path,) in path_rows]
    return BenchmarkIndex(shards or [partial(_Matcher, _EMPTY_ITEMS, limits)])


def find_contamination(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return one row per distinct ``doc_id`` and ``text``, describing the full text's overlap with the benchmark.

    ``spans`` holds the maximal runs of words covered by qualifying matches, as half-open word and UTF-8 byte ranges.
    They contain ``n_hit`` of the ``n_words`` words. ``longest_match`` is the longest qualifying match with one item,
    and ``item_ids`` lists the matched items as sorted strings. Null text has no words, and memory use is proportional
    to text length. Other columns are ignored, an empty benchmark matches nothing, and empty input returns no rows.
    """
    return _merge_findings(_scan_documents(documents, index))


def decontaminate(
    documents: DataFrame,
    index: BenchmarkIndex,
    max_hit_ratio: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Remove benchmark passages from the documents, preserving all columns.

    Each span is replaced by a newline, and ``length_column``, if given, is updated to the new character count. A
    document is dropped if its fraction of matched words exceeds ``max_hit_ratio``, or if the words around a removed
    span form a new match. All other rows, including null and empty texts, are unchanged, and duplicates are preserved.
    Empty input returns no rows.
    """
    findings, count = _materialize_contaminated(documents, index)
    matched = _filter_by_keys(documents, findings, count, "left_semi").select(
        F.struct("*").alias("row"), _document_key().alias("key")
    )
    repairable = findings.filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    row = F.col("row").withField("text", F.col("kept"))
    if length_column:
        row = row.withField(
            length_column,
            F.length("kept").cast(documents.schema[length_column].dataType),
        )
    cleaned = materialize(
        matched.join(
            repairable.select(F.struct("doc_id", "text_hash").alias("key"), "spans"),
            "key",
        )
        .select("row", _remove_spans(F.col("row.text"), F.col("spans")).alias("kept"))
        .select(row.alias("row"))
        .select("row.*")
    )
    new_matches = _materialize_contaminated(cleaned, index)
    return _filter_by_keys(documents, findings, count, "left_anti").union(
        _filter_by_keys(cleaned, *new_matches, "left_anti")
    )


def _load_matcher(path: str) -> _Matcher:
    return pickle.loads(storage.read_bytes(path))


def _scan_documents(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    finding_columns = (
        text_udf(_FINDINGS_SCHEMA, shard)("text").alias("found")
        for shard in index.shards
    )
    return union_tables(
        *(
            documents.select(*_document_key_columns(), column)
            for column in finding_columns
        )
    )


def _merge_findings(shard_findings: DataFrame) -> DataFrame:
    merged = shard_findings.groupBy("doc_id", "text_hash").agg(
        F.max("found.n_words").alias("n_words"),
        F.max("found.longest_match").alias("longest_match"),
        _merge_spans(F.flatten(F.collect_set("found.spans"))).alias("spans"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("found.item_ids")))
        ).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return merged.withColumn("n_hit", n_hit)


def _materialize_contaminated(
    documents: DataFrame, index: BenchmarkIndex
) -> tuple[DataFrame, int]:
    return materialize_with_count(
        _merge_findings(
            _scan_documents(documents, index).filter(F.size("found.spans") > 0)
        )
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _document_key() -> Column:
    return F.struct(*_document_key_columns())


def _filter_by_keys(
    documents: DataFrame, findings: DataFrame, count: int, how: str
) -> DataFrame:
    keys = broadcast_if_small(
        findings.select(F.struct("doc_id", "text_hash").alias("key")), count
    )
    return (
        documents.select(F.struct("*").alias("row"), _document_key().alias("key"))
        .join(keys, "key", how)
        .select("row.*")
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for end_field in ("end_word", "end_byte"):
            extended = extended.withField(
                end_field, F.greatest(last[end_field], span[end_field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_SCHEMA), merge_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
    ends = F.array_append(spans["first_byte"], F.octet_length(text).cast("long"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text.cast("binary"), start + 1, end - start),
    )
    return F.array_join(parts.cast("array<string>"), "\n")


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span that ends after all existing ones, merging it with any overlapping or adjacent spans."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _locate_span(
    words: WordBatch, text_idx: int, start: int, end: int
) -> tuple[int, int, int, int]:
    """Convert a batch-level word span to word and byte offsets within its text."""
    word_base = words.bounds[text_idx]
    byte_base = words.byte_bounds[text_idx]
    return (
        start - word_base,
        end - word_base,
        words.starts[start] - byte_base,
        words.starts[end - 1] + words.lengths[end - 1] - byte_base,
    )
