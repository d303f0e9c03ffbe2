"""Turning logged chats into training text, with built-in functions only.

A service that logs the whole history with every request stores each conversation many times, each snapshot a prefix
of the next. A rolling hash gives every turn a key for all turns before it. A conversation whose own key is among those
is such a snapshot, and an anti-join removes it. Only hashes are shuffled until it is known what stays.

Turns are ranked without gathering their conversation, so an endless one, or a default id, never meets in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.llm.bounded import broadcast_if_small
from assayline.operators.ordering import (
    RunningAggregate,
    last_before,
    number_rows,
    scan,
    position_bucket,
)
from assayline.operators.stacking import union_tables
from assayline.scratch import materialize

TURNS_PER_PART = 4096

# The hash is two independent 64-bit lanes.
_HASH_LANES = ("high", "low")
_PREFIX_KEY = ("n_turns", *_HASH_LANES)
_TURN_ORDER = ("turn", "role", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds each turn; ChatML by default. Only the turns of ``trained_role`` are to be learned."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    asking_role: str = "user"


def deduplicate_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """The conversations that are a prefix of no longer one: ``conv_id``, ``n_turns`` and the number of ``copies``.

    Conversations are compared by the ``role`` and ``text`` of their turns in the order of ``turn``, whose values may
    have gaps. Of equal conversations the smallest id stays. Repeated rows count once, different rows with one turn
    number are ordered by role and then by a hash of the text, and a null turn number counts as -1. A null text is
    empty, rows without a ``conv_id`` belong to no conversation, and other columns are ignored. Texts of any length
    are compared by their SHA-256, and an empty table gives no rows.
    """
    return _drop_prefix_duplicates(_rank_turns(turns), part_turns)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Each of the :func:`maximal_conversations` as one row of ``text``, with ``part`` 0 and ``n_parts`` 1.

    Only a conversation of more than ``part_turns`` turns, however they are numbered, comes in several parts of about
    that many. A part begins with a turn of the asking role, unless that role has been silent for a whole part.

    ``trained_spans`` are the half-open ranges of characters that the loss applies to. A null role is rendered as the
    template's missing role. The template's markers are broken by a space where a message itself holds them, so that no
    message can open or close a turn.
    """
    messages = _prepare_messages(turns)
    ranked = _rank_turns(turns)
    long_ids = materialize(
        ranked.filter(F.col("n_turns") == part_turns).select("conv_id")
    )
    long_ids = broadcast_if_small(long_ids, long_ids.count())
    cuts = materialize(
        _assign_parts(
            ranked.join(long_ids, "conv_id", "left_semi"),
            part_turns,
            template.asking_role,
        )
    )

    identity = F.struct("conv_id", *_TURN_ORDER).alias("identity")
    in_long = messages.join(long_ids, "conv_id", "left_semi").select("*", identity)
    in_parts = union_tables(
        messages.join(long_ids, "conv_id", "left_anti").withColumn("part", F.lit(0)),
        in_long.join(cuts.select(identity, "part"), "identity").drop("identity"),
    )
    gathered = in_parts.groupBy("conv_id", "part").agg(
        F.collect_set(F.struct(*_TURN_ORDER, "text")).alias("turns")
    )

    part_counts = cuts.groupBy("conv_id").agg((F.max("part") + 1).alias("n_parts"))
    kept = (
        _drop_prefix_duplicates(ranked, part_turns)
        .join(part_counts, "conv_id", "left")
        .fillna({"n_parts": 1})
    )
    kept = kept.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    blocks = F.transform(
        "turns",
        lambda turn: F.concat(
            turn["head"], turn["body"], F.lit(template.between_turns)
        ),
    )
    return (
        gathered.join(kept, ["conv_id", "part"])
        .withColumn(
            "turns",
            F.transform(
                F.sort_array("turns"),
                lambda message: _render_message(message, template),
            ),
        )
        .withColumns(
            {
                "text": F.array_join(blocks, ""),
                "trained_spans": _loss_spans(F.col("turns"), template),
            }
        )
        .drop("turns")
    )


def _prepare_messages(turns: DataFrame) -> DataFrame:
    filled = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .fillna({"turn": -1, "text": ""})
    )
    return filled.withColumn("digest", _digest("text"))


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn without its text, with the ``n_turns`` before it and its own share of the rolling hash."""
    numbered = number_rows(
        _prepare_messages(turns).drop("text").distinct(),
        ["conv_id"],
        _TURN_ORDER,
        "n_turns",
    )
    marks = {
        f"own_{lane}": F.xxhash64(
            F.lit(lane), "n_turns", F.isnull("role"), "role", "digest"
        )
        for lane in _HASH_LANES
    }
    return materialize(numbered.withColumns(marks))


def _drop_prefix_duplicates(ranked: DataFrame, part_turns: int) -> DataFrame:
    rolling = {
        lane: _exclusive_prefix_xor(F.col(f"own_{lane}")) for lane in _HASH_LANES
    }
    proper_prefixes = scan(
        ranked,
        ["conv_id"],
        ["n_turns"],
        position_bucket("n_turns", part_turns),
        **rolling,
    )
    whole = (F.bit_xor(f"own_{lane}").alias(lane) for lane in _HASH_LANES)
    return (
        ranked.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), *whole)
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(
            proper_prefixes.select(*_PREFIX_KEY).distinct(),
            list(_PREFIX_KEY),
            "left_anti",
        )
        .select("conv_id", "n_turns", "copies")
    )


def _assign_parts(ranked: DataFrame, part_turns: int, asking_role: str) -> DataFrame:
    """Add the ``part`` in which a turn's question falls. Answers without end are cut every ``part_turns`` after it."""
    rank = F.col("n_turns")
    asks = F.when(F.col("role") == asking_role, rank)
    after_question = scan(
        ranked,
        ["conv_id"],
        ["n_turns"],
        position_bucket(rank, part_turns),
        asked=last_before(asks),
    )
    question = F.coalesce(asks, "asked", F.lit(0))
    part = position_bucket(question, part_turns) + position_bucket(
        rank - question, part_turns
    )
    return after_question.select("conv_id", *_TURN_ORDER, part.alias("part"))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _exclusive_prefix_xor(value: Column) -> RunningAggregate:
    def over_earlier(values: Column, window: WindowSpec) -> Column:
        return F.bit_xor(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return RunningAggregate(
        over_rows=lambda window: over_earlier(value, window),
        summary=lambda _: F.bit_xor(value),
        over_spans=over_earlier,
        merge=lambda near, far: F.coalesce(near, F.lit(0)).bitwiseXOR(
            F.coalesce(far, F.lit(0))
        ),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    def defused(text: Column) -> Column:
        for marker in (template.before_role, template.end_of_turn):
            if len(marker.strip()) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text

    role = F.coalesce(message["role"], F.lit(template.missing_role))
    return F.struct(
        F.concat(
            F.lit(template.before_role), defused(role), F.lit(template.after_role)
        ).alias("head"),
        F.concat(defused(message["text"]), F.lit(template.end_of_turn)).alias("body"),
        (role == template.trained_role).alias("trained"),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        with_own = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], with_own).otherwise(so_far["spans"])
        return F.struct(
            (end + len(template.between_turns)).alias("at"), spans.alias("spans")
        )

    nothing = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns, nothing, advance)["spans"]
