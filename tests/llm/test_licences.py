"""All licence notices and SPDX tags here are synthetic test data and do not apply to this file."""

import random
import re

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayline.llm import licence_terms as terms
from assayline.llm.licence_terms import Catalogue, Licence, to_postfix
from assayline.llm.licences import (
    SPDX_TAG,
    filter_by_licence,
    summarise_licences,
    scan_licences,
)
from assayline.llm.queries import BASE_NOTICES_SQL, document_licences
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches
from tests.llm.corpus import ascii_lower, documents, with_clashing_columns

SIMPLE_EXPRESSIONS = {
    "cc0-1.0": terms.PUBLIC_DOMAIN,
    "mit": terms.PERMISSIVE,
    "apache-2.0 WITH llvm-exception": terms.PERMISSIVE,
    "gpl-2.0+ WITH classpath-exception-2.0": terms.WEAK_COPYLEFT,
    "gpl-3.0-or-later WITH unheard-of": terms.COPYLEFT,
    "licenseref-own": terms.UNKNOWN,
    "cc-by-nc-4.0 WITH font-exception-2.0": terms.RESTRICTED,
}


def joined(left, operator, right):
    """Combine two subtrees into (text, restriction, root operator), parenthesising only where precedence requires."""
    operands = (
        f"( {text} )" if (operator, child_operator) == ("AND", "OR") else text
        for text, _, child_operator in (left, right)
    )
    return (
        f" {operator} ".join(operands),
        (max if operator == "AND" else min)(left[1], right[1]),
        operator,
    )


EXPRESSION_TREES = st.recursive(
    st.sampled_from(
        [(text, restriction, None) for text, restriction in SIMPLE_EXPRESSIONS.items()]
    ),
    lambda trees: st.builds(joined, trees, st.sampled_from(["AND", "OR"]), trees),
)


@given(EXPRESSION_TREES)
def test_evaluation_matches_expression_tree(tree):
    assert Catalogue().evaluate(tree[0].split()).restriction == tree[1]


@given(
    st.lists(
        st.sampled_from(["x", "x", "x", "AND", "OR", "WITH", "(", ")"]), max_size=7
    )
)
def test_parser_accepts_valid_and_rejects_invalid_expressions(tokens):
    reduced = " ".join(tokens).replace("x WITH x", "e").replace("x", "e")
    previous = None
    while reduced != previous:
        reduced, previous = re.sub(r"e (AND|OR) e|\( e \)", "e", reduced), reduced
    if reduced == "e":
        assert sorted(to_postfix(tokens)) == sorted(
            token for token in tokens if token not in "()"
        )
    else:
        with pytest.raises(ValueError):
            to_postfix(tokens)


@pytest.mark.parametrize(
    "text",
    [
        "a WITH b WITH c",
        "( a ) WITH b",
        "a WITH ( b )",
        "a OR b )",
        "( a",
        "a b",
        "( )",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        to_postfix(text.split())


def test_operator_precedence_and_deeply_nested_parentheses():
    assert (
        to_postfix("a OR b AND c WITH d OR e".split())
        == "a b c d WITH AND OR e OR".split()
    )
    assert to_postfix(["("] * 50_000 + ["a"] + [")"] * 50_000) == ["a"]


def test_scan_returns_expression_restriction_and_labels(spark):
    cases = {
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": (
            "gpl-2.0-only WITH linux-syscall-note",
            terms.WEAK_COPYLEFT,
            ["gpl"],
        ),
        "<!-- SPDX-License-Identifier: (MIT or AGPL-3.0+) AND MPL-2.0 -->\nor so": (
            "(mit OR agpl-3.0+) AND mpl-2.0",
            terms.WEAK_COPYLEFT,
            ["agpl", "mit", "mpl"],
        ),
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": (
            "mit OR cc-by-nc-4.0",
            terms.PERMISSIVE,
            ["cc-by", "cc-by-nc", "mit"],
        ),
        "SPDX-License-Identifier: MIT Copyright (c) 2020, icons CC BY-SA": (
            "mit AND cc-by-sa",
            terms.COPYLEFT,
            ["cc-by", "cc-by-sa", "mit"],
        ),
        "SPDX-License-Identifier: MIT OR": ("malformed", terms.UNKNOWN, ["malformed"]),
        "Every file has an SPDX license identifier.": (None, 0, []),
        "Under the GNU General Public License, version 2.1, or the MIT Licence. Art: CC BY 4.0. CC BY 4.0": (
            "(gpl-2.1 OR mit) AND cc-by-4.0",
            terms.PERMISSIVE,
            ["cc-by", "gpl", "mit"],
        ),
        "GNU GPL v3 or later, with parts under the MIT License": (
            "gpl-3.0 AND mit",
            terms.COPYLEFT,
            ["gpl", "mit"],
        ),
        "The MIT License. Or not: all rights reserved.": (
            "mit AND all-rights-reserved",
            terms.RESERVED,
            ["all-rights-reserved", "mit"],
        ),
    }
    result_df = scan_licences(documents(spark, enumerate(cases)))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "expression", "restriction", "labels"
        )
    ] == list(cases.values())


def test_restrictive_licence_variants_are_not_classified_as_permissive(spark):
    cases = {
        "Creative Commons Attribution-NoDerivs 3.0 Unported": (
            "cc-by-nd-3.0",
            terms.RESTRICTED,
        ),
        "Creative Commons Attribution Non-Commercial Share Alike": (
            "cc-by-nc-sa",
            terms.RESTRICTED,
        ),
        "Creative Commons Attribution-Noncommercial-No Derivative Works 2.5": (
            "cc-by-nc-nd-2.5",
            terms.RESTRICTED,
        ),
        "Creative Commons Attribution-Share Alike 3.0": (
            "cc-by-sa-3.0",
            terms.COPYLEFT,
        ),
        "https://creativecommons.org/licenses/by-nc/4.0/": (
            "cc-by-nc-4.0",
            terms.RESTRICTED,
        ),
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0-DE": (
            "cc-by-nc-sa-3.0-de",
            terms.RESTRICTED,
        ),
        "SPDX-License-Identifier: GFDL-1.3-no-invariants-or-later": (
            "gfdl-1.3-no-invariants-or-later",
            terms.COPYLEFT,
        ),
        "SPDX-License-Identifier: Apache-2.0-unsellable": (
            "apache-2.0-unsellable",
            terms.UNKNOWN,
        ),
    }
    result_df = scan_licences(documents(spark, enumerate(cases)))
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "expression", "restriction")
    ] == list(cases.values())


def test_grant_overrides_preceding_rights_reserved_and_url_merges_with_matching_notice(
    spark,
):
    cases = {
        "# All rights reserved.\n#\n# Redistribution and use in source and binary forms": "bsd",
        "// All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license": "bsd",
        "All Rights Reserved. Licensed under the Apache License, Version 2.0": "apache-2.0",
        "All rights reserved.\nSPDX-License-Identifier: MIT OR ISC": "mit OR isc",
        "All rights reserved. Icons are licensed under the MIT License": "all-rights-reserved AND mit",
        "Photos: all rights reserved. Code: all rights reserved. MIT License": "all-rights-reserved AND mit",
        "MIT License or CC BY-NC (https://creativecommons.org/licenses/by-nc/4.0/)": "mit OR cc-by-nc-4.0",
        "CC BY (https://creativecommons.org/licenses/by-nc/4.0/)": "cc-by AND cc-by-nc-4.0",
    }
    result_df = scan_licences(documents(spark, enumerate(cases)))
    assert [
        expression
        for _, expression in collect_sorted_rows(result_df, "doc_id", "expression")
    ] == list(cases.values())


def test_finds_all_phrase_occurrences(spark):
    phrases = [
        SPDX_TAG,
        *(notice for licence in terms.LICENCES for notice in licence.notices),
    ]
    rng = random.Random(12)
    fragments = [*phrases, *"CC by NC sa mit License émit K ß 4".split()]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
    ] + ["cc", "", None, "by"]
    texts = [
        text
        and re.sub(" ", lambda _: rng.choice([" ", " ", "-", "_\n", "", "\xa0"]), text)
        for text in texts
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        candidates = (
            (pos, phrase, phrase.split())
            for pos in range(len(words))
            for phrase in phrases
        )
        expected.append(
            (
                doc_id,
                len(words),
                {
                    (pos, phrase)
                    for pos, phrase, tokens in candidates
                    if words[pos:][: len(tokens)] == tokens
                },
            )
        )
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(texts))),
        "doc_id",
        "n_words",
        "findings",
    )
    assert [
        (doc_id, count, {finding[:2] for finding in findings})
        for doc_id, count, findings in actual
    ] == expected
    assert (
        sum(len(findings) for *_, findings in actual)
        == sum(len(findings) for *_, findings in expected)
        > 500
    )


def test_handles_edge_case_rows(spark):
    long_text = (
        "cc by ä " * 100_000
        + "x " * 1_000_000
        + "SPDX-License-Identifier: "
        + "GPL-2.0 AND " * 50_000
        + "MIT"
    )
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        *[(3, "mit license, zlib license")] * 2,
        (4, long_text),
    ]
    result_df = scan_licences(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "size(findings)", "deciding", "restriction"
        )
    ) == [
        (None, 2, 1, "cc-by", terms.PERMISSIVE),
        (1, 0, 0, None, 0),
        (2, 0, 0, None, 0),
        *[(3, 4, 2, "zlib", terms.PERMISSIVE)] * 2,
        (4, 1_500_004, 100_001, "gpl-2.0", terms.COPYLEFT),
    ]
    assert scan_licences(documents(spark, [])).isEmpty()


def test_filter_and_summary_support_custom_licence(spark):
    catalogue = Catalogue(
        [
            *terms.LICENCES,
            Licence("house", terms.RESERVED, ["nur für den hausgebrauch"]),
        ]
    )
    texts = [
        "no notice",
        "MIT License",
        "the MIT License",
        "Nur für den Hausgebrauch!",
        "GNU GPL",
    ]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    assert (
        collect_sorted_rows(filter_by_licence(docs_df, terms.PERMISSIVE, catalogue))
        == collect_sorted_rows(docs_df)[:3]
    )
    summary_df = summarise_licences(scan_licences(docs_df, catalogue)).drop(
        "restriction"
    )
    assert collect_sorted_rows(summary_df) == [
        (None, 1, 2),
        ("gpl", 1, 2),
        ("house", 1, 4),
        ("mit", 2, 5),
    ]


def test_base_notices_match_duckdb_on_stored_documents(spark, stored):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{stored}/documents.parquet").create_view("documents")
        expected = connection.sql(BASE_NOTICES_SQL).to_arrow_table()
    result_df = document_licences(spark, stored)
    assert_matches(result_df.select(*expected.column_names), expected)
    assert ("cc-by", "cc-by,cc-by-nc", terms.RESTRICTED) in collect_sorted_rows(
        result_df, "base_labels", "labels", "score"
    )
