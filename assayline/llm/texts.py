"""Whole texts inside tasks: bounded batches of them, and their bytes and words as NumPy arrays."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.session import limit_arrow_batch_size

# How much text is worked on at a time, in arrays many times its size.
BATCH_BYTES = 1 << 20


def byte_class(pattern: bytes) -> bytes:
    """A translation table with 1 for the bytes that match ``pattern`` and 0 for the others."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Runs of texts of about ``batch_bytes`` in all, which bounds a task's working arrays. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    batch_of = segment_offsets(sizes)[:-1] // batch_bytes
    return [
        slice(*ends) for ends in pairwise([*run_starts(batch_of).tolist(), len(texts)])
    ]


def text_udf(
    result_type: str, prepare: Callable[[], Callable[[pa.Array], pa.Array]]
) -> Callable[..., Column]:
    """A column function of one text. ``prepare`` runs once per task and returns what computes a batch."""

    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for texts in batches:
            compute = compute or prepare()
            for rows in batch_slices(texts):
                yield compute(texts[rows])

    @F.arrow_udf(result_type)
    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(computed(batches))

    limit_arrow_batch_size(SparkSession.active())
    # Keeps Catalyst from evaluating the function once more for a filter on its result.
    return over_texts.asNondeterministic()


def map_text_batches(
    rows: DataFrame,
    function: Callable[[Iterator], Iterator],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, with about ``batch_bytes`` of the column ``text`` in each batch."""

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded = (
            batch[some]
            for batch in batches
            for some in batch_slices(batch["text"], batch_bytes)
        )
        return _with_memory_release(function(bounded))

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(over_batches, schema)


def _with_memory_release(results: Iterator) -> Iterator:
    """A worker outlives its task, and its allocators would keep the most that any task has needed."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each text. Null is the empty text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    """Where each word starts among the bytes of the batch."""
    lengths: np.ndarray
    bounds: np.ndarray
    """Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""
    byte_bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return segment_ids(np.diff(self.bounds))

    def encode(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The distinct words, and each word's place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, word_bytes: bytes) -> WordBatch:
    """The longest runs of bytes of the class ``word_bytes`` in each text."""
    data, byte_bounds = text_bytes(texts)
    inside = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = inside[1:] & inside[:-1]
    goes_on[byte_bounds] = False
    starts = np.flatnonzero(inside & ~goes_on[:-1])
    lengths = np.flatnonzero(inside & ~goes_on[1:]) + 1 - starts
    values = binary_array(data[inside], segment_offsets(lengths))
    return WordBatch(
        values, starts, lengths, np.searchsorted(starts, byte_bounds), byte_bounds
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of ``data``, cut at the elements ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments of these sizes, the number of its segment."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges with these starts and sizes, one after the other."""
    bounds = segment_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums
