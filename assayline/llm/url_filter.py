"""Allow or block pages using URL rules, falling back to link-graph trust scores when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import salted_left_join
from assayline.llm.link_graph import extract_linked_hosts, propagate_trust
from assayline.llm.urls import url_host, url_path
from assayline.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seed_hosts: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    The longest matching rule takes precedence, and block rules win ties. The rules also seed the link graph built
    from ``html``: a host's initial trust is the fraction of its pages that they allow, and its initial distrust is the
    fraction that they block. ``seed_hosts`` (``host``, ``trust``, ``distrust``) supplies any number of extra seeds. A
    page with no matching rule is blocked if its host's distrust exceeds its trust by at least ``threshold``.

    A null URL or one without ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    ``html`` has no links, duplicate rows get the same verdict, and other columns are ignored. The input is scanned
    once, ``html`` is searched in full regardless of length, and empty input yields no rows.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html"
    )
    annotated = parsed.select(
        "*",
        _first_matching_rule(rules).alias("fit"),
        extract_linked_hosts("html").alias("targets"),
    )
    annotated = materialize(
        annotated.select("page_id", "host", "path", "fit.*", "targets")
    )

    pages_with_host = annotated.filter(F.col("host") != "")
    seed_counts = {
        name: F.count_if(F.col("ruling") == verdict)
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    }
    seeds = pages_with_host.groupBy("host").agg(
        *((count / F.count("*")).alias(name) for name, count in seed_counts.items())
    )
    if seed_hosts is not None:
        seeds = seeds.union(seed_hosts.select(*seeds.columns))
    links = pages_with_host.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )

    scored = salted_left_join(
        annotated.drop("targets"),
        propagate_trust(links, seeds, damping, tolerance),
        "host",
        "page_id",
    )
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("ruling", graph_verdict).alias("verdict")
    return scored.fillna(0, list(seed_counts)).select(
        "page_id", "host", "path", "rule", verdict, *seed_counts
    )


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    first_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return F.struct(first_match[0].alias("rule"), first_match[1].alias("ruling"))
