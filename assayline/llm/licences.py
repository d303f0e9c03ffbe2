"""Detect licence declarations in text and evaluate how restrictive they are.

A single Aho-Corasick automaton matches the SPDX identifier tag and all notice phrases in one pass over each tokenised
batch. Expressions are parsed after SPDX tags or built from notices joined by "or". All expressions in a text are
combined with AND and evaluated by :mod:`~assayline.llm.licence_terms`. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assayline.llm.licence_terms import (
    AND,
    OR,
    ALL_RIGHTS_RESERVED,
    WITH,
    Catalogue,
    ends_operand,
    is_identifier,
    label_of,
    starts_operand,
    to_postfix,
)
from assayline.llm.texts import (
    WordBatch,
    segment_offsets,
    byte_class,
    split_words,
    text_bytes,
    text_udf,
)

SPDX_TAG = "spdx license identifier"
# Placeholder for an SPDX tag whose expression cannot be parsed.
MALFORMED = "malformed"

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_COLON = re.compile(rb"[ \t]*:")
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[.-]+[a-z0-9]+)*\+?)")
_VERSION = re.compile(
    rb"[ ,(/-]{1,3}(?:version |v\.? ?|(?=\d\.\d))(\d)(?:\.(\d))?(?!\w)"
)
# Matches the text between two notices offered as alternatives within one sentence.
_CHOICE = re.compile(rb"(?:[^.]|\.(?=\w)){0,40}\bor\b(?![^.]*\blater\b)[^.]{0,40}")
# Matches the text between a notice and its licence URL.
_LINK = re.compile(rb"(?:[^.]|\.(?=\w)){0,40}(?://|www\.)")
# Matches the text between "all rights reserved" and a licence grant. A space matches any whitespace or punctuation.
_GRANT = re.compile(
    (
        rb" (?:(?:(?:use of )?this (?:source )?\w+ is )?"
        rb"(?:(?:licensed|released|distributed) under|governed by) (?:the terms of )?(?:the |an? )?)?"
    ).replace(b" ", rb"[^0-9a-z\x80-\xff]++")
)
_SCAN_SCHEMA = (
    "n_words long, findings array<struct<word_no: long, phrase: string, labels: array<string>>>, "
    "expression string, deciding string, restriction double"
)


def scan_licences(
    documents: DataFrame, catalogue: Catalogue = Catalogue()
) -> DataFrame:
    """Scan documents for licences, returning one row per input row with ``doc_id``, ``n_words`` and:

    - ``findings``: every ``phrase`` match, including nested matches, ordered by zero-based ``word_no``;
    - ``labels``: the sorted, distinct licence labels of all findings;
    - ``expression``: the combined expression from SPDX tags and longest-match notices, including any versions;
    - ``restriction``: the reuse restriction score from 0 to 1, and ``deciding``, the licence that determines it.

    "All rights reserved" is treated like any other notice unless a licence immediately follows, as in the standard BSD
    header. A notice followed by its own licence URL appears once in the expression.

    A-Z is lower-cased, and words are runs of digits, letters and non-ASCII characters. Restriction ties are broken by
    name: OR takes the first and AND the last. Texts without findings, including null or empty ones, have restriction 0
    and a null expression. Each text is scanned whole, so memory use is proportional to its length. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    scanned = documents.select("doc_id", _scan_text(catalogue).alias("scan")).select(
        "doc_id", "scan.*"
    )
    return scanned.withColumn("labels", distinct_labels(F.col("findings")))


def distinct_labels(findings: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(findings["labels"])))


def filter_by_licence(
    documents: DataFrame, max_restriction: float, catalogue: Catalogue = Catalogue()
) -> DataFrame:
    """Return rows whose restriction score is at most ``max_restriction``, preserving all columns."""
    return documents.where(_scan_text(catalogue)["restriction"] <= max_restriction)


def summarise_licences(scanned: DataFrame) -> DataFrame:
    """Count ``documents`` and ``words`` per ``deciding`` licence, which is null when no licence was found."""
    aggregations = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return scanned.groupBy("deciding", "restriction").agg(*aggregations)


def _scan_text(catalogue: Catalogue) -> Column:
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))
    return text_udf(_SCAN_SCHEMA, lambda: _Scanner(catalogue, result_type).scan)("text")


@dataclass
class _Match:
    """A matched phrase with its word and byte spans within the batch."""

    first: int
    last: int
    start: int
    end: int
    phrase: str
    tokens: list[str] = field(default_factory=list)

    def labels(self) -> list[str]:
        licence_ids = (
            token
            for prev, token in pairwise(["", *self.tokens])
            if is_identifier(token) and prev != WITH
        )
        return list(dict.fromkeys(map(label_of, licence_ids)))


class _Scanner:
    def __init__(self, catalogue: Catalogue, result_type: pa.StructType):
        from ahocorasick import Automaton

        self.catalogue = catalogue
        self.result_type = result_type
        self.automaton = Automaton()
        self.labels = {
            spelling: licence.label
            for licence in catalogue.licences
            for notice in licence.notices
            for spelling in (notice, notice.replace(" license", " licence"))
        }
        for phrase in (SPDX_TAG, *self.labels):
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        lowered = pc.ascii_lower(texts)
        words = split_words(lowered, _WORD_BYTES)
        data = text_bytes(lowered)[0].tobytes()
        rows = [
            {"n_words": count, "findings": [], "restriction": 0.0}
            for count in np.diff(words.bounds).tolist()
        ]
        matches = sorted(
            self._matches(words), key=lambda match: (match.first, -match.last)
        )
        for text_idx, group in groupby(
            matches,
            lambda match: np.searchsorted(words.bounds, match.first, "right") - 1,
        ):
            rows[text_idx] |= self._read(
                list(group),
                data,
                words.bounds[text_idx],
                words.byte_bounds[text_idx + 1],
            )
        return pa.array(rows, self.result_type)

    def _matches(self, words: WordBatch) -> Iterator[_Match]:
        """Yield phrase matches. The automaton's input has a space after each word and an extra one before each text."""
        word_bytes, offsets = text_bytes(words.values)
        delimited = np.insert(
            word_bytes,
            np.concatenate([offsets[1:], offsets[words.bounds[:-1]]]),
            ord(" "),
        )
        delimiter_offsets = segment_offsets(words.lengths + 1)[1:] + words.owners()
        for end_offset, phrase in self.automaton.iter(
            delimited.tobytes().decode("latin-1")
        ):
            last = int(np.searchsorted(delimiter_offsets, end_offset))
            first = last - phrase.count(" ")
            yield _Match(
                first,
                last,
                words.starts[first],
                words.starts[last] + words.lengths[last],
                phrase,
            )

    def _read(
        self, matches: list[_Match], data: bytes, first_word: int, text_end: int
    ) -> dict:
        clauses, prev = [], None
        for match in matches:
            match.tokens, match.end = self._statement(match, data, text_end)
            if not match.tokens or (prev and match.start < prev.end):
                continue
            are_notices = prev and SPDX_TAG not in (prev.phrase, match.phrase)
            if (
                are_notices
                and match.labels() == prev.labels()
                and _LINK.fullmatch(data, prev.end, match.start)
            ):
                clauses[-1][-1] = max(clauses[-1][-1], *match.tokens, key=len)
            elif are_notices and _offers_choice(data, prev.end, match.start):
                clauses[-1] += [OR, *match.tokens]
            elif clauses[-1:] == [[ALL_RIGHTS_RESERVED]] and _GRANT.fullmatch(
                data, prev.end, match.start
            ):
                clauses[-1] = list(match.tokens)
            else:
                clauses.append(list(match.tokens))
            prev = match
        findings = [
            (match.first - first_word, match.phrase, match.labels())
            for match in matches
        ]
        if not clauses:
            return {"findings": findings}
        tokens = _join_with_and(clauses)
        restriction, deciding = self.catalogue.evaluate(tokens)
        expression = " ".join(tokens).replace("( ", "(").replace(" )", ")")
        return {
            "findings": findings,
            "expression": expression,
            "deciding": deciding,
            "restriction": restriction,
        }

    def _statement(
        self, match: _Match, data: bytes, text_end: int
    ) -> tuple[list[str], int]:
        """Return a match's expression tokens and end offset. An SPDX tag without a colon has no tokens."""
        if match.phrase != SPDX_TAG:
            if version := _VERSION.match(data, match.end, text_end):
                return [
                    f"{self.labels[match.phrase]}-{int(version[1])}.{int(version[2] or 0)}"
                ], version.end()
            return [self.labels[match.phrase]], match.end
        colon = _COLON.match(data, match.end, text_end)
        return (
            _parse_tag_expression(data, colon.end(), text_end)
            if colon
            else ([], match.end)
        )


def _parse_tag_expression(
    data: bytes, offset: int, text_end: int
) -> tuple[list[str], int]:
    """Parse an SPDX expression up to the line end, an unsupported character, or prose not preceded by an operator."""
    tokens = []
    while match := _TOKEN.match(data, offset, text_end):
        word = match[1].decode()
        token = word.upper() if word.upper() in (AND, OR, WITH) else word
        if tokens and ends_operand(tokens[-1]) and starts_operand(token):
            break
        tokens.append(token)
        offset = match.end()
    try:
        to_postfix(tokens)
    except ValueError:
        return [MALFORMED], offset
    return tokens, offset


def _offers_choice(data: bytes, start: int, end: int) -> bool:
    return end - start < 90 and _CHOICE.fullmatch(data, start, end) is not None


def _join_with_and(clauses: list[list[str]]) -> list[str]:
    distinct = dict.fromkeys(map(tuple, clauses))
    tokens = []
    for clause in distinct:
        tokens += (
            [AND, "(", *clause, ")"]
            if OR in clause and len(distinct) > 1
            else [AND, *clause]
        )
    return tokens[1:]
