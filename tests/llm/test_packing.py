import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayline.llm import tokenizing
from assayline.llm.packing import assemble_sequences, place_pieces
from assayline.llm.packing_plan import (
    _PieceInventory,
    best_fit_decreasing,
    plan_sequences,
)
from assayline.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, create_df, random_text, with_clashing_columns


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


def reference_chunks(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    chunks = [
        (start, np.array(ids[start : start + capacity], "<u4"))
        for start in range(0, len(ids), capacity)
    ]
    return [
        (chunk_index, start, len(chunk), chunk.tobytes())
        for chunk_index, (start, chunk) in enumerate(chunks)
    ]


def check_and_count_sequence_tokens(packed_df):
    """Assert that the pieces in each sequence are contiguous, then return the token count per sequence."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 1, 2, 3, 7, 10**12])))
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(counts, 30):
        assert sum(lengths) <= 30 and num_sequences > 0
        for length in lengths:
            planned_counts[length] += num_sequences
    assert planned_counts == counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_on_counts_matches_per_piece_reference(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gaps += [20] * all(gap < length for gap in gaps)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    patterns = best_fit_decreasing(Counter(lengths), 20)
    assert sorted(
        20 - sum(piece_lengths)
        for piece_lengths, num_sequences in patterns
        for _ in range(num_sequences)
    ) == sorted(gaps)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=12), st.integers(0, 6))
def test_complement_returns_exact_fit_with_fewest_pieces_or_none(lengths, num_removed):
    inventory = _PieceInventory(Counter(lengths), 24)
    remaining = lengths[num_removed:]
    for length in lengths[:num_removed]:
        inventory.change(length, -1)
    for gap in range(25):
        exact_fits = [
            sorted(subset)
            for size in range(4)
            for subset in combinations(remaining, size)
            if sum(subset) == gap
        ]
        actual = inventory.complement(gap)
        assert (
            sorted(actual) in exact_fits and len(actual) == len(exact_fits[0])
            if exact_fits
            else actual is None
        )


@pytest.mark.parametrize(
    "counts", [{40: 6, 30: 12}, {34: 6, 23: 6, 22: 6, 21: 6}, {13: 42, 11: 14}]
)
def test_exact_complements_pack_optimally_where_best_fit_does_not(counts):
    min_sequences = sum(length * count for length, count in counts.items()) // 100
    assert (
        count_sequences(plan_sequences(counts, 100))
        == min_sequences
        < count_sequences(best_fit_decreasing(counts, 100))
    )


def test_encoder_matches_tokenizer_for_normalised_word_variants(tokenizer_dir):
    encoder = tokenizing._Encoder((tokenizer_dir / TOKENIZER_FILE).read_text())
    rng = random.Random(7)
    letters = [
        chr(code_point) for code_point in range(0x500) if chr(code_point).isalpha()
    ]
    fragments = [*"aAjJIsS..,,'\u030c\u0307가ᄀ", *"     ", "the", "Word"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)] + [
        f"{letter}. A{letter}, {letter}Z" for letter in letters
    ]
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encoder.folds
        and [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
        == expected
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(
    spark, settings, tokenizer_dir, monkeypatch, name
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    rng = random.Random(6)
    edge_cases = [
        *" \t\n\r\x0b\x00\x01\x1c\x85\xa0 ́'sStΣİé1😀.",
        "<|endoftext|>",
        "  ",
        "word",
    ]
    texts = [
        None,
        "",
        " ",
        random_text(rng, 3000),
        "x" * 500,
        *("".join(rng.choices(edge_cases, k=25)) for _ in range(200)),
    ]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = [
        (doc_id, *chunk)
        for doc_id, text in enumerate(texts)
        for chunk in reference_chunks(tokenizer, text, 16)
    ]
    assert (
        collect_sorted_rows(
            tokenizing.tokenize_into_chunks(docs_df, str(tokenizer_dir / name), 16, 0)
        )
        == expected
    )


def test_packing_round_trips_with_duplicate_and_null_doc_ids(spark, tokenizer_dir):
    rng = random.Random(7)
    rows = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(100)] + [
        (7, "same"),
        (None, None),
    ] * 40
    chunks_df = tokenizing.tokenize_into_chunks(
        documents(spark, rows), str(tokenizer_dir / TOKENIZER_FILE), 32, 0
    )
    packed_df = place_pieces(
        chunks_df.selectExpr("*", "1 AS key", "2 AS row", "3 AS rank", "4 AS offset"),
        32,
    )
    token_counts = check_and_count_sequence_tokens(packed_df)
    assert (
        max(token_counts) <= 32
        and len(token_counts) <= math.ceil(sum(token_counts) / 32) + 1
    )
    unpacked = Counter(
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    )
    assert unpacked == Counter(collect_sorted_rows(chunks_df, "doc_id", "piece", "ids"))


def test_empty_table(spark, tokenizer_dir):
    chunks_df = tokenizing.tokenize_into_chunks(
        documents(spark, []), str(tokenizer_dir / TOKENIZER_FILE), 8, 0
    )
    assert place_pieces(chunks_df, 8).isEmpty()


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        place_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8
        )


def test_packing_is_near_optimal_on_stored_documents(spark, stored, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    packed_df = packed_pieces(spark, stored)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (row["doc_id"], *metadata, zlib.crc32(ids))
        for row in pq.read_table(f"{stored}/documents.parquet").to_pylist()
        for *metadata, ids in reference_chunks(tokenizer, row["text"], 2048)
    )
    token_counts = check_and_count_sequence_tokens(packed_df)
    assert max(token_counts) <= 2048 and len(token_counts) <= 1.005 * math.ceil(
        sum(token_counts) / 2048
    )
