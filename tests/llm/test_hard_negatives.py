import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayline.llm.bit_codes import BitCoder
from assayline.llm.hard_negatives import Shard, encode_vectors, mine_hard_negatives
from assayline.llm.queries import training_triples
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, with_clashing_columns


def create_embeddings_df(spark, rows, label_type="int"):
    return with_clashing_columns(
        create_df(
            spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
        )
    )


def reference_triplets(rows, anchor_step, band=(80, 100)):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_step == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[anchor], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked = sorted(
            set(vectors) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:5]:
            low, high = (percent * scores[positive] for percent in band)
            negatives = [
                vec_id
                for vec_id in ranked
                if labels[vec_id] != labels[anchor]
                and low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[:5], 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("codes", [1, 3])
@pytest.mark.parametrize("dimensions", [1, 2, 7, 64, 130, 1100])
def test_intervals_contain_exact_scores(dimensions, codes):
    rng = np.random.default_rng(dimensions)
    coder = BitCoder.random(dimensions, codes)
    code_aligned = np.rint(
        np.sign(rng.normal(size=(20, dimensions))) @ coder.rotations[0].T * 10**6
    )
    scales = 10.0 ** rng.integers(-1, 6, (200, 1))
    vectors = np.vstack(
        [
            rng.normal(size=(200, dimensions)) * scales,
            code_aligned,
            np.eye(3, dimensions),
        ]
    ).astype(int)
    queries = np.vstack([vectors, -vectors])
    lower_bounds, upper_bounds = coder.intervals(
        coder.prepare(queries), coder.encode(vectors)
    )
    assert (lower_bounds <= queries @ vectors.T).all() and (
        queries @ vectors.T <= upper_bounds
    ).all()


def test_additional_codes_narrow_intervals():
    vectors = np.random.default_rng(1).integers(-99, 100, (100, 64))
    widths = []
    for coder in (BitCoder.random(64, num_codes) for num_codes in (1, 2, 3)):
        lower_bounds, upper_bounds = coder.intervals(
            coder.prepare(vectors), coder.encode(vectors)
        )
        widths.append(
            (upper_bounds - lower_bounds).mean() / 2 / (vectors**2).sum(axis=1).mean()
        )
    assert widths == pytest.approx([0.62, 0.39, 0.25], abs=0.02)


def test_prunes_most_pairs_before_scoring(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 64)) / 8
    encoded = encode_vectors(
        create_embeddings_df(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        )
    )
    table = encoded.rows.toArrow().combine_chunks()
    band = {"positive_id": 0, "positive_score": 30_000, "low": 24_000, "high": 30_000}
    shard = Shard(encoded.coder, table)
    assert (
        len(
            shard.best(
                table.to_batches()[0][:20].append_column(
                    "bands", pa.array([[band]] * 20)
                ),
                5,
                True,
            )
        )
        > 50
    )
    assert shard.scored < 0.2 * 20 * 6000


@pytest.mark.parametrize("tile", [{}, {"block_anchors": 30, "shard_rows": 700}])
def test_triplets_match_reference_with_skewed_vectors_and_labels(
    spark, tile, monkeypatch
):
    monkeypatch.setattr("assayline.llm.hard_negatives._ROWS_AT_ONCE", 100)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (2000, 6)) / 256
    vectors[rng.random(2000) < 1 / 3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(2000).tolist(),
            vectors.tolist(),
            rng.choice(list("aaaabcdefgh"), 2000),
        )
    )
    result_df = mine_hard_negatives(
        encode_vectors(create_embeddings_df(spark, rows, "string")),
        F.col("vec_id") % 25 == 0,
        **tile,
    )
    assert collect_sorted_rows(result_df) == reference_triplets(rows, 25) != []


def test_band_is_inclusive_and_handles_non_positive_scores(spark):
    positives = [
        (vec_id, [score / 256], 1) for vec_id, score in enumerate([1, 100, 0, -10])
    ]
    negatives = [
        (vec_id, [score / 256], 2)
        for vec_id, score in enumerate([101, 100, 95, 80, 79, 0, -9, -10], 10)
    ]
    encoded = encode_vectors(create_embeddings_df(spark, positives + negatives))
    actual = collect_sorted_rows(
        mine_hard_negatives(encoded, F.col("vec_id") == 0),
        "positive_score",
        "rank",
        "negative_score",
    )
    assert actual == [(0, 1, 0), (100, 1, 100), (100, 2, 95), (100, 3, 80)]
    narrow_band_df = mine_hard_negatives(
        encoded, F.col("vec_id") == 0, band_percent=(79, 95)
    )
    assert collect_sorted_rows(narrow_band_df) == reference_triplets(
        positives + negatives, 100, (79, 95)
    )


def test_drops_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [
        (0, [1.0, 0.5], 1),
        (1, [1.0], 1),
        (2, [0.9, 0.0, 7.0], 2),
        (3, [], 2),
        (4, [0.0], 1),
        (5, [1.0], 3),
    ]
    duplicates = [valid_rows[0], valid_rows[2], (1, [2.0], 1)]
    invalid_rows = [
        (6, None, 2),
        (7, [1.0], None),
        (8, [1.0, None], 2),
        (9, [1.0, math.nan], 2),
        (None, [1.0], 2),
    ]
    result_df = mine_hard_negatives(
        encode_vectors(
            create_embeddings_df(spark, valid_rows + duplicates + invalid_rows)
        ),
        F.lit(True),
    )
    assert collect_sorted_rows(result_df) == reference_triplets(valid_rows, 1) != []


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1)]])
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert training_triples(create_embeddings_df(spark, rows)).isEmpty()


def test_triplets_match_reference_on_stored_embeddings(spark, stored):
    rows = list(
        zip(*pq.read_table(f"{stored}/embeddings.parquet").to_pydict().values())
    )
    assert (
        collect_sorted_rows(
            training_triples(spark.read.parquet(f"{stored}/embeddings.parquet"))
        )
        == reference_triplets(rows, 100)
        != []
    )


def test_oversized_vectors_are_fully_scored_without_increasing_code_dimensions(spark):
    rng = np.random.default_rng(5)
    dimensions_by_id = {0: 100_000, 3: 60_000, 4: 500, 7: 500, 10: 40, 11: 300, 20: 17}
    rows = [
        (vec_id, (rng.random(dimensions_by_id.get(vec_id, 4)) / 4).tolist(), vec_id % 3)
        for vec_id in range(120)
    ]
    encoded = encode_vectors(create_embeddings_df(spark, rows))
    actual = collect_sorted_rows(
        mine_hard_negatives(encoded, F.col("vec_id") % 10 == 0, band_percent=(0, 100))
    )
    assert encoded.coder.dimensions == 16 and actual == reference_triplets(
        rows, 10, band=(0, 100)
    )
    assert {row[3] for row in actual if row[:2] == (0, 3)} >= {4, 7, 11}
