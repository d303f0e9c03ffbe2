"""Pack document pieces into as few training sequences as possible, without splitting them further.

Only the piece count per length is collected to the driver. The resulting plan is broadcast as a slot table, and the
``n``-th piece of each length is assigned to that length's ``n``-th slot, so packing is global across the corpus.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.packing_plan import PackingPattern, plan_sequences
from assayline.operators.ordering import number_rows
from assayline.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``length`` tokens a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens; a null or out-of-range length raises an error.
    Pieces of equal length are ordered by ``doc_id`` and ``piece``, and each duplicate row gets its own slot. All input
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    produces no sequences.
    """
    row = F.struct("*").alias("row")
    keyed = pieces.drop("sequence_id", "offset").select(
        row, F.monotonically_increasing_id().alias("key")
    )
    keyed = materialize(keyed, compression="zstd")
    lengths = keyed.select(
        "key",
        "row.doc_id",
        "row.piece",
        F.coalesce("row.length", F.lit(0)).alias("length"),
    )
    counts = (
        lengths.groupBy(F.greatest(F.least("length", F.lit(capacity + 1)), F.lit(0)))
        .count()
        .collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(dict(counts), capacity))
    )

    slot_index = F.col("rank") - F.col("first_rank")
    assignments = (
        number_rows(lengths, ["length"], ["doc_id", "piece", "key"], "rank")
        .join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            "key",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, "per_sequence")
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``pieces`` that define its attention boundaries."""
    piece = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = placed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
