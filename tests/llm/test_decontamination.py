import os
import random
import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayline.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
    index_benchmark,
)
from assayline.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from assayline.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches
from tests.llm.corpus import ascii_lower, documents, create_df, with_clashing_columns

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven twelve"
FILLER = "Völlig harmlos. " * 10


def index(spark, items, **options):
    return index_benchmark(
        with_clashing_columns(create_df(spark, items, "item_id long, text string")),
        **options,
    )


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items, thresholds):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = thresholds.window(len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            matched_positions |= set(range(start, start + size))
            matched_ids |= {str(item_id)} - {"None"}
    return len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected_lengths = [
        max(
            size for size in range(end + 1) if text[end - size : end] in " ".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length, _ in automaton.stream(text.encode(), 0)
    ] == expected_lengths
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [(MatchThresholds(5), 10_000), (MatchThresholds(6, 0.6), 150)],
)
def test_contamination_matches_brute_force_regardless_of_sharding(
    spark, limits, shard_bytes
):
    rng = random.Random(2)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [(item_id, random_text(rng.randint(3, 12))) for item_id in range(14)]
    items += [
        items[0],
        (3, random_text(5)),
        (None, random_text(4)),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        random_text(rng.randrange(80)) + rng.choice(["", "new "]) + random_text(9)
        for _ in range(150)
    ] + [None, "", "..."]
    result_df = find_contamination(
        with_clashing_columns(documents(spark, [*enumerate(texts)] * 2)),
        index(spark, items, limits=limits, shard_bytes=shard_bytes),
    )
    expected = [
        (doc_id, *reference_contamination(text, items, limits))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_automata_are_built_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()

    def build_on_executor_only(sequences):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside the tasks")
        return SuffixAutomaton(sequences)

    monkeypatch.setattr(
        "assayline.llm.decontamination.SuffixAutomaton", build_on_executor_only
    )
    sharded_index = index(
        spark, [(7, BENCHMARK_ITEM), (8, FILLER)], shard_bytes=len(BENCHMARK_ITEM)
    )
    (result,) = find_contamination(
        documents(spark, [(1, FILLER + BENCHMARK_ITEM)]), sharded_index
    ).collect()
    assert (len(sharded_index.shards), result.n_hit, result.item_ids) == (
        2,
        32,
        ["7", "8"],
    )


def test_locates_passage_at_end_of_very_long_text(spark):
    text = FILLER * 30_000 + BENCHMARK_ITEM.upper() + "!"
    (result,) = find_contamination(
        documents(spark, [(1, text)]), index(spark, [(7, BENCHMARK_ITEM)])
    ).collect()
    (span,) = result.spans
    assert (result.longest_match, span.first_word, span.end_word) == (
        12,
        600_000,
        600_012,
    )
    assert (
        text.encode()[span.first_byte : span.end_byte]
        == BENCHMARK_ITEM.upper().encode()
    )


def test_removes_contaminated_passages_and_preserves_other_data(spark):
    first_half = BENCHMARK_ITEM[:27]
    second_half = BENCHMARK_ITEM[27:]
    clean_rows = [(1, None), (2, ""), (3, FILLER + first_half), (4, FILLER)]
    rows_to_edit = [
        (4, f"{FILLER}({BENCHMARK_ITEM}) é {BENCHMARK_ITEM}. {FILLER}"),
        *[(None, f"{BENCHMARK_ITEM} {FILLER}")] * 2,
    ]
    rows_to_drop = [
        (5, f"{BENCHMARK_ITEM} and no more"),
        (6, f"{FILLER}{first_half} {BENCHMARK_ITEM} {second_half}"),
    ]
    input_df = with_clashing_columns(
        documents(spark, clean_rows + rows_to_edit + rows_to_drop).withColumn(
            "n_chars", F.lit(-1)
        )
    )
    result_df = decontaminate(
        input_df, index(spark, [(7, BENCHMARK_ITEM)]), length_column="n_chars"
    )
    edited_rows = [(4, f"{FILLER}(\n) é \n. {FILLER}"), *[(None, f"\n {FILLER}")] * 2]
    expected = [(*row, -1) for row in clean_rows] + [
        (*row, len(row[1])) for row in edited_rows
    ]
    assert sorted(
        collect_sorted_rows(result_df, "doc_id", "text", "n_chars"), key=str
    ) == sorted(expected, key=str)
    assert result_df.dtypes == input_df.dtypes


def test_handles_empty_benchmark_and_empty_documents(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, BENCHMARK_ITEM)]), index(spark, [])),
        "n_words",
        "n_hit",
    ) == [(12, 0)]
    assert decontaminate(
        documents(spark, []), index(spark, [(7, BENCHMARK_ITEM)])
    ).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, stored):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{stored}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_matches(benchmark_overlap(spark, stored), expected)
