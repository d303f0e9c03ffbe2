import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from assayline.llm import bounded
from assayline.llm.queries import simhash_groups
from assayline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    create_df,
    random_text,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_clusters(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def collect_fingerprint_links(spark, fingerprints, max_distance):
    signed_df = create_df(
        spark,
        [(fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints],
        "fingerprint long",
    )
    return [
        (source % 2**64, target % 2**64)
        for source, target in build_fingerprint_edges(signed_df, max_distance).collect()
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_anchor_based_components_match_brute_force(spark, settings, distance):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        # These bits fold to the same position, so the fingerprints share all their anchors.
        fingerprints |= {
            fingerprint,
            fingerprint ^ (1 | 1 << 31),
            fingerprint ^ (6 | 6 << 31),
        }
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    expected = reference_clusters(
        {fingerprint: fingerprint for fingerprint in fingerprints}, distance
    )
    assert (
        reference_components(
            fingerprints, collect_fingerprint_links(spark, fingerprints, distance)
        )
        == expected
    )


def test_large_near_duplicate_cluster_has_linear_edge_count(spark):
    edges = collect_fingerprint_links(spark, range(1024), 2)
    assert set(reference_components(range(1024), edges).values()) == {0}
    assert len(edges) < 3 * 1024


def test_fingerprints_and_groups_edge_case_documents(spark):
    long_text = random_text(random.Random(1), 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one two",
        "ONE\x0btwo",
        "É a b",
        "é a b",
        "a b c d",
    ]
    texts += [long_text, long_text + " x"]
    rows = [*enumerate(texts), (3, "One"), (None, "one")]
    actual = near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    actual = collect_sorted_rows(actual, "doc_id", "fingerprint", "component_id")
    assert [component_id for *_, component_id in actual] == [
        3,
        0,
        0,
        0,
        3,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
    ]
    assert {doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual} == {
        doc_id: reference_simhash(text) for doc_id, text in rows
    }


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", broadcast_keys)
    duplicate_rows = [
        (doc_id, "the same few words") for doc_id in (None, *range(10, 200))
    ]
    other_rows = [
        (1, "twice over"),
        (1, "twice over"),
        (1, "another text"),
        (None, "unnamed"),
        (3, None),
        (2, ""),
    ]
    input_df = with_clashing_columns(documents(spark, duplicate_rows + other_rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "unnamed"),
        (1, "another text"),
        (1, "twice over"),
        (2, ""),
        (10, "the same few words"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_groups_match_brute_force_on_stored_documents(spark, data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    clusters = reference_clusters(fingerprints, 2)
    assert len(set(clusters.values())) < len(clusters)
    expected = [
        (doc_id, f"{fingerprint:016x}", clusters[doc_id])
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert (
        collect_sorted_rows(simhash_groups(spark, str(data_root / "sf0.001")))
        == expected
    )
