"""Aggregation of turns into conversations, with bounded row size regardless of how large a conversation is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    left,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from fitloom.llm.joins import salted_join
from fitloom.operators.key_ranges import KeyRanges
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.workspace import materialize

# Sort texts by a prefix of this length and break ties by hash, to keep the sort key short.
_SORTED_CHARACTERS = 32


def collect_conversations(
    turns: DataFrame, turns_per_part: int = 4096, part_bytes: int = 8 << 20
) -> DataFrame:
    """Group turns by ``conv_id`` into ordered ``turns`` of ``(role, text)``, with a 0-based ``part`` and ``n_parts``.

    Each part divides ``part_bytes`` evenly into ``turns_per_part`` slots, and a turn uses as many slots as its role and
    text need (at least one). A conversation that fits becomes one row. Larger ones are numbered in parallel and split
    into consecutive parts. Turns are never split, so a part may exceed ``part_bytes``, but only by its last turn.

    Rows are deduplicated. Turns with a null number sort last, and ties are broken by role and text. Turns with a null
    ``conv_id`` are dropped, and empty input produces no rows.
    """
    if min(turns_per_part, part_bytes) < 1:
        raise ValueError("a part needs room for at least one turn")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", "text"
    )
    slots = _turn_slot_count(turns_per_part, part_bytes)
    sizes = turns.groupBy("conv_id").agg(F.sum(slots).alias("n_slots"))
    oversized = materialize(sizes.filter(col("n_slots") > turns_per_part))
    with_parts = turns.selectExpr("*", "0L AS part", "1L AS n_parts")
    if not oversized.isEmpty():
        oversized = broadcast_if_small(oversized)
        oversized_parts = _assign_parts(
            turns.join(oversized, "conv_id", "left_semi"), slots, turns_per_part
        )
        with_parts = with_parts.join(oversized, "conv_id", "left_anti").unionByName(
            oversized_parts
        )
    sorted_turns = sort_array(
        collect_set(struct(*_order(), struct("role", "text").alias("said")))
    )
    conversations = with_parts.groupBy("conv_id", "part", "n_parts").agg(
        sorted_turns["said"].alias("turns")
    )
    return conversations.select("conv_id", "turns", "part", "n_parts")


def _turn_slot_count(turns_per_part: int, part_bytes: int) -> Column:
    """Return the number of slots a turn uses, capped at ``turns_per_part`` so that no part is empty."""
    n_bytes = sum(
        coalesce(octet_length(name), lit(0)).cast("bigint") for name in ("role", "text")
    )
    return least(
        greatest(ceil(n_bytes * turns_per_part / part_bytes), lit(1)),
        lit(turns_per_part),
    )


def _assign_parts(turns: DataFrame, slots: Column, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each to the ``part`` that contains its first slot."""
    with_slots = materialize(turns.distinct().withColumn("slots", slots))
    numbered = materialize(
        KeyRanges(with_slots, "conv_id", *_order(), weight="slots").numbered("number")
    )
    n_parts = expr(f"(max(number) - min(number)) div {turns_per_part} + 1").alias(
        "n_parts"
    )
    extents = numbered.groupBy("conv_id").agg(F.min("number").alias("start"), n_parts)
    part = expr(f"(number - start) div {turns_per_part}").alias("part")
    return salted_join(numbered, extents, "conv_id", "number").select(
        *turns.columns, part, "n_parts"
    )


def _order() -> list[Column]:
    text_prefix = left("text", lit(_SORTED_CHARACTERS))
    return [
        col("turn").isNull(),
        col("turn"),
        col("role"),
        text_prefix,
        xxhash64("text"),
    ]
