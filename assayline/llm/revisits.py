"""Resolve WARC "not modified" revisit records to full responses.

A crawler stores no payload for an HTTP 304 response. If the validators match, the payload is taken from the latest
earlier full response for the same URL, with its headers updated as an HTTP cache would (RFC 9111, 3.2 and 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import adaptive_salted_left_join
from assayline.llm.urls import canonical_url
from assayline.llm.warc import get_header
from assayline.operators.ordering import last_before, scan
from assayline.scratch import materialize, releasing_shuffles

# Headers that a 304 response may update. Excludes those that describe the stored payload or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_RECORD_KEY = ("record_id", "url", "captured_at", "warc_file", "record_no")
_REVISITS_PER_SALT = 10_000


def resolve_revisits(
    records: DataFrame, permitted: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the :func:`read_warc` schema.

    Each revisit is matched to its original: the latest earlier full response (status 200, not partial) with the same
    canonical URL. Ties go to the greatest ``record_id``. The ``outcome`` is

    - ``resolved`` if the ETags match (falling back to the Last-Modified dates) and the payload digests do not conflict;
    - ``validator_mismatch`` if that check fails, or ``unverified`` if the two records share no validator;
    - ``no_earlier_response`` if there is no original, or ``unusable`` if the revisit lacks a valid URL or a timestamp.

    An unreadable archive segment may have contained revisits, so it also produces a row, with outcome ``unreadable``
    and its file, position and ``problem``.

    Only resolved rows carry the original's ``payload`` and ``headers``, with the ``permitted`` headers updated from the
    revisit. Duplicate revisits produce duplicate rows, duplicate responses are deduplicated, and other records and
    columns are ignored. The as-of join shuffles no payloads and range-partitions hot URLs by timestamp. A payload
    shared by very many revisits is replicated in a salted join to avoid skew. Empty input produces no rows.
    """
    is_full = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("partial").eqNullSafe(True)
    )
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    captures = materialize(
        records.filter(is_full | is_revisit | F.col("problem").isNotNull()).select(
            canonical_url("url").alias("canonical_url"),
            "captured_at",
            F.col("record_type").eqNullSafe("response").alias("is_full"),
            F.struct(
                F.struct(*_RECORD_KEY).alias("identity"),
                "payload_digest",
                "headers",
                "problem",
            ).alias("own"),
        )
    )
    with releasing_shuffles(records.sparkSession):
        revisits = materialize(
            _match_originals(captures, permitted).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )

    # Payloads are shuffled once. A second shuffle is only needed to deduplicate repeated responses.
    payloads = records.filter(is_full).select(
        _source_struct(F.lit(True), F.struct(*_RECORD_KEY)), "payload"
    )
    if (
        not captures.filter("is_full")
        .groupBy(F.xxhash64("own.identity"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        payloads = payloads.groupBy("source").agg(F.max("payload").alias("payload"))
    return adaptive_salted_left_join(
        revisits, payloads, "source", "row_no", _REVISITS_PER_SALT
    ).drop("source", "row_no")


def _match_originals(captures: DataFrame, permitted: Sequence[str]) -> DataFrame:
    current = F.col("own")
    original = F.col("original")
    is_resolved = F.col("outcome") == "resolved"
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    latest_response = last_before(
        F.when(F.col("is_full") & _has_url_and_timestamp(), current)
    )
    return (
        scan(
            captures,
            ["canonical_url"],
            ["captured_at", "is_full", "own"],
            original=latest_response,
        )
        .filter(~F.col("is_full"))
        .withColumn("outcome", _classify_revisit(current, original))
        .select(
            "own.identity.*",
            "canonical_url",
            "outcome",
            "own.problem",
            original["identity"]["record_id"].alias("original_id"),
            original["identity"]["captured_at"].alias("original_captured_at"),
            F.when(
                is_resolved,
                _merge_headers(original["headers"], current["headers"], permitted),
            ).alias("headers"),
            # Unresolved rows join on their own record key, which matches no response and avoids null-key skew.
            _source_struct(
                is_resolved,
                F.when(is_resolved, original).otherwise(current)["identity"],
            ),
        )
    )


def _has_url_and_timestamp() -> Column:
    return F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()


def _classify_revisit(revisit: Column, original: Column) -> Column:
    new_etag, old_etag = (
        get_header(record["headers"], "etag") for record in (revisit, original)
    )
    new_date, old_date = (
        get_header(record["headers"], "last-modified") for record in (revisit, original)
    )
    # A strong ETag only matches the same strong ETag; a weak one matches either kind.
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    digests_match = revisit["payload_digest"] == original["payload_digest"]
    is_match = F.coalesce(
        etags_match, new_date == old_date, digests_match
    ) & F.coalesce(digests_match, F.lit(True))
    return (
        F.when(revisit["problem"].isNotNull(), "unreadable")
        .when(~_has_url_and_timestamp(), "unusable")
        .when(original.isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _merge_headers(
    stored: Column, incoming: Column, permitted: Sequence[str]
) -> Column:
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )
    updates = F.filter(
        incoming, lambda header: F.lower(header["name"]).isin(*permitted)
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    return F.concat(
        F.filter(
            stored,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        ),
        updates,
    )


def _source_struct(is_full: Column, record_key: Column) -> Column:
    return F.struct(is_full.alias("is_full"), record_key.alias("identity")).alias(
        "source"
    )
