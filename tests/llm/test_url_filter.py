"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayline.llm.link_graph import (
    extract_linked_hosts,
    propagate_trust,
    step,
    materialize_transitions,
)
from assayline.llm.queries import URL_RULES, page_verdicts
from assayline.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages
from tests.builders import collect_sorted_rows
from tests.llm.corpus import ascii_lower, create_df, with_clashing_columns

SEEDS_SCHEMA = "host string, trust double, distrust double"


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}.test/x">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?q=/x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=http://a.net/fr/": ("example.com", "", None, ALLOW),
        "://a.net/fr/\n1": ("a.net", "/fr/\n1", "net/fr/", BLOCK),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_pages(
        create_pages_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(cases)] * 2
        ),
        URL_RULES,
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == [
        case for case in cases.values() for _ in range(2)
    ]


def test_extracts_hosts_only_from_followable_external_links(spark):
    html = """<A class=x HREF='HTTP://One.test?q'> <a href=//two.test/> <a href="/local"> <a href="mailto:a@b.test">
        <a rel="noopener nofollow" href="http://paid.test"> <!-- <a href="http://comment.test"> -->
        <script>'<a href="http://script.test">'</script> <link href="http://style.test">"""
    pages_df = create_pages_df(
        spark,
        [
            (
                1,
                None,
                html
                + "<p>padding" * 200_000
                + make_html_links("one", "last")
                + "<!-- <a" * 50_000,
            )
        ],
    )
    assert pages_df.select(extract_linked_hosts("html")).first()[0] == [
        "one.test",
        "two.test",
        "last.test",
    ]


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(3)
    num_hosts = 25
    damping = 0.4
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(70)
    ]
    restart_weights = np.zeros((num_hosts, 2))
    restart_weights[[1, 2, 0, 3], [0, 0, 1, 1]] = 1, 0.5, 1, 0.25
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    transitions = [
        matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for matrix in (adjacency, adjacency.T)
    ]
    expected = [
        np.linalg.solve(np.eye(num_hosts) - damping * matrix.T, weights)
        for matrix, weights in zip(transitions, restart_weights.T)
    ]

    edges_df = create_df(
        spark,
        [*((str(a), str(b)) for a, b in edges), ("1", None)],
        "source string, target string",
    )
    seeds_df = create_df(
        spark,
        [(str(host), *weights) for host, weights in enumerate(restart_weights)],
        SEEDS_SCHEMA,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in propagate_trust(
        edges_df, seeds_df, damping, tolerance=1e-4
    ).collect():
        actual[int(host)] = scores
    assert actual.T == pytest.approx(np.array(expected), abs=2e-4)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark,
):
    sites = {
        "good": make_html_links("vouched"),
        "bad": make_html_links("victim"),
        "vouched": make_html_links("bad"),
        "farm": make_html_links("bad"),
        "feeder": make_html_links("farm"),
        "victim": "",
        "fan": make_html_links("listed"),
    }
    pages_df = create_pages_df(
        spark, [(None, f"http://{host}.test/", html) for host, html in sites.items()]
    )
    rules = [
        Rule(ALLOW, "good.test", "/"),
        Rule(ALLOW, "bad.test", "/"),
        Rule(BLOCK, "bad.test", "/"),
    ]
    classified_df = classify_pages(
        pages_df, rules, create_df(spark, [("listed.test", None, 1.0)], SEEDS_SCHEMA)
    )
    blocked_hosts = [
        host
        for host, verdict in collect_sorted_rows(classified_df, "host", "verdict")
        if verdict == BLOCK
    ]
    assert blocked_hosts == ["bad.test", "fan.test", "farm.test", "feeder.test"]


@pytest.mark.parametrize(("crawled", "listed"), [(0, 0), (3000, 0), (0, 3000)])
def test_unrelated_seeds_do_not_affect_link_chain_verdicts(spark, crawled, listed):
    sites = {
        "a": make_html_links("x.bad"),
        "b": make_html_links("a"),
        "c": make_html_links("b"),
        "x.bad": "",
    }
    sites |= {f"{i}.bad": "" for i in range(crawled)}
    pages_df = create_pages_df(
        spark,
        [
            (page_id, f"http://{host}.test/", html)
            for page_id, (host, html) in enumerate(sites.items())
        ],
    )
    blocklist_df = create_df(
        spark, [(f"{i}.listed.test", 0.0, 1.0) for i in range(listed)], SEEDS_SCHEMA
    )
    classified_df = classify_pages(
        pages_df, [Rule(BLOCK, "bad.test", "/")], blocklist_df
    ).filter("page_id < 3")
    expected = [
        (page_id, BLOCK, pytest.approx(0.85 ** (page_id + 1))) for page_id in range(3)
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "verdict", "distrust") == expected
    )


def test_cycle_scores_converge_within_tolerance(spark):
    damping, tolerance = 0.7, 0.2
    edges_df = create_df(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    scores_df = propagate_trust(
        edges_df, create_df(spark, [("a", 1.0, 0.0)], SEEDS_SCHEMA), damping, tolerance
    )
    assert (
        0
        <= 1 / (1 - damping) - sum(row.trust for row in scores_df.collect())
        <= tolerance
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_pages(create_pages_df(spark, []), []).isEmpty()


def test_step_avoids_shuffling_bucketed_edges_and_salts_hubs(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = create_df(
        spark, [("hub", str(i)) for i in range(100)], "source string, target string"
    )
    transitions = materialize_transitions(edges_df, damping=0.5, hub_edges=25)
    assert (
        len(set(collect_sorted_rows(transitions.edges.filter("host = 'hub'"), "salt")))
        == 4
    )
    walks_df = create_df(
        spark,
        [("trust", "hub", 1.0, 3.0)],
        "kind string, host string, weight double, visits double",
    )
    result_df = step(walks_df, transitions)
    assert (
        sorted(row[2:] for row in result_df.collect())
        == [(0, 3)] + [(0.005, 0.005)] * 100
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    edge_side, _ = plan[plan.index("ShuffledHashJoin") :].split("Bucketed: true", 1)
    assert "Exchange" not in edge_side and "Sort" not in edge_side


def reference_verdicts(rows, damping):
    """Compute each page's host, path, rule and verdict locally, solving for trust and distrust scores exactly."""
    parsed_pages, edges = [], set()
    for page_id, url, html in rows:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        host = ascii_lower(host)
        matching_rules = (
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        parsed_pages.append(
            (
                page_id,
                host,
                path,
                max(matching_rules, key=lambda rule: len(rule.name), default=None),
            )
        )
        edges |= {
            (host, target)
            for target in re.findall(r'href="https://([^/]+)', html)
            if target != host
        }
    hosts = sorted({row[1] for row in parsed_pages} | {target for _, target in edges})
    adjacency = np.array(
        [[(source, target) in edges for target in hosts] for source in hosts]
    )
    scores = {}
    for verdict, matrix in ((ALLOW, adjacency), (BLOCK, adjacency.T)):
        rule_matches = [
            (host, bool(rule) and rule.verdict == verdict)
            for _, host, _, rule in parsed_pages
        ]
        seeds = [
            np.mean(
                [matched for page_host, matched in rule_matches if page_host == host]
                or 0
            )
            for host in hosts
        ]
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores[verdict] = np.linalg.solve(
            np.eye(len(hosts)) - damping * transitions.T, seeds
        )
    graph_verdicts = dict(
        zip(hosts, np.where(scores[BLOCK] - scores[ALLOW] >= 0.1, BLOCK, ALLOW))
    )
    return sorted(
        (*row, rule and rule.name, rule.verdict if rule else graph_verdicts[row[1]])
        for *row, rule in parsed_pages
    )


def test_linked_crawl_verdicts_match_reference(spark):
    rng, rows = random.Random(11), []
    hosts = [f"h{i}.{rng.choice(['com', 'net', 'org', 'org'])}" for i in range(40)]
    for page_id in range(120):
        url = f"http://{rng.choice(hosts)}/{rng.choice(['es', 'fr', 'en'])}/"
        rows.append((page_id, url, f'<a href="https://{rng.choice(hosts)}/">'))
    expected = reference_verdicts(rows, damping=0.4)
    assert [
        row[:5]
        for row in collect_sorted_rows(
            classify_pages(create_pages_df(spark, rows), URL_RULES, damping=0.4)
        )
    ] == expected
    assert {verdict for *_, rule, verdict in expected if rule is None} == {ALLOW, BLOCK}


def test_stored_page_verdicts_match_reference(spark, stored):
    rows = zip(*pq.read_table(f"{stored}/pages.parquet").to_pydict().values())
    actual = [row[:5] for row in collect_sorted_rows(page_verdicts(spark, stored))]
    assert actual == reference_verdicts(rows, damping=0.85) and {
        row[4] for row in actual
    } == {ALLOW, BLOCK}
