"""Format conversation pairs for preference training.

The common prefix of the chosen and rejected conversations is rendered once as the prompt. The remaining turns of each
form its completion, with a loss mask covering only the assistant's text and end-of-turn markers. Template markers are
tokenized separately from roles and text, and only markers yield control tokens, so message text cannot inject a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fitloom.functions.runs import (
    list_column,
    counts_to_offsets,
    positions_in_runs,
    sum_runs,
)
from fitloom.llm.joins import salted_join
from fitloom.llm.texts import rebatch_by_text_size, use_small_batches
from fitloom.llm.tokenization import Encoder, get_shared_tokenizer

SIDES = ("chosen", "rejected")

_TURNS_TYPE = "array<struct<role: string, text: string>>"
# Number of segments per turn, and number of header segments that precede the message text.
_PER_TURN, _PER_HEADER = 6, 3


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``before_text``, text, ``end_of_turn`` and ``between_turns``.

    Defaults to ChatML. Within these four markers, the tokenizer's special tokens and the ``control_tokens`` each encode
    to a single id. A control token missing from the vocabulary gets the next free id, as if it had been added.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    control_tokens: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    @property
    def markers(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.end_of_turn, self.between_turns

    def segments(self, turns: Column) -> Column:
        """Flatten turns into segments with ``text``, a ``marker`` index (-1 for content) and a ``trained`` flag."""

        def make_segment(
            content: Column | int, trained: Column | bool = False
        ) -> Column:
            text, marker = (
                (lit(self.markers[content]), content)
                if isinstance(content, int)
                else (content, -1)
            )
            return struct(
                text.alias("text"),
                lit(marker).alias("marker"),
                lit(trained).alias("trained"),
            )

        def render_turn(turn: Column) -> Column:
            header = (make_segment(0), make_segment(turn["role"]), make_segment(1))
            trained = turn["role"] == self.trained_role
            return array(
                *header,
                make_segment(turn["text"], trained),
                make_segment(2, trained),
                make_segment(3),
            )

        return flatten(transform(turns, render_turn))


def format_preferences(
    pairs: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a DataFrame of ``pair_id`` and the turn arrays ``chosen`` and ``rejected``, without a shuffle.

    Returns ``pair_id``, ``status``, ``n_shared_turns``, ``prompt`` and ``prompt_ids``, plus each side's completion
    text, ``_ids`` and ``_mask``. Prompt and completion concatenate to the full conversation. If both sides continue
    with the same role, that turn's header is part of the prompt, as at inference time. Segments are tokenized
    independently, so no token crosses a mask boundary and marker strings inside a message cannot shift one.

    Every pair yields one row, including duplicates, and nothing is truncated. ``status`` is ``identical`` if the sides
    are equal, ``one_sided`` if a completion has nothing to train on, and ``ok`` otherwise. Null conversations and texts
    are treated as empty, and null roles as ``unknown``. Empty input returns an empty DataFrame.
    """
    return _format_pairs(
        _compare_sides(pairs, template, "pair_id"), tokenizer_path, template, "pair_id"
    )


def format_preference_parts(
    parts: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like :func:`format_preferences`, for pairs that may not fit in one row and are split into ``n_parts`` rows.

    Both sides must be split at the same turns, with ``part`` giving the row order. Returns one row per ``pair_id`` and
    ``part``, with the pair-level ``status``. Concatenating texts, ids and masks in part order reproduces the full pair,
    and ``n_shared_turns`` sums to the pair's total. Only multi-part pairs are shuffled; they require an id and are
    dropped if it is null.
    """
    compared = _compare_sides(parts, template, "pair_id", "part", "n_parts")
    is_multipart = coalesce(col("n_parts") > 1, lit(False))
    merged = compared.filter(~is_multipart).unionByName(
        _merge_part_comparisons(compared.filter(is_multipart), template)
    )
    return _format_pairs(merged, tokenizer_path, template, "pair_id", "part")


def _format_pairs(
    compared: DataFrame, tokenizer_path: str, template: ChatTemplate, *keys: str
) -> DataFrame:
    tokenizer = get_shared_tokenizer(
        compared.sparkSession, tokenizer_path, template.control_tokens
    )
    use_small_batches(compared.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            encoded = batch.select([*keys, "status", "n_shared_turns"])
            for name in ("prompt", *SIDES):
                for suffix, column in zip(
                    ("", "_ids", "_mask"),
                    _encode_segments(batch[name], encoder, template),
                ):
                    encoded = encoded.append_column(name + suffix, column)
            yield encoded

    segmented = _build_segments(compared, template, *keys)
    key_fields = (f"{name} {dtype}" for name, dtype in segmented.dtypes[: len(keys)])
    encoded_fields = (
        f"{name} string, {name}_ids array<int>, {name}_mask array<boolean>"
        for name in ("prompt", *SIDES)
    )
    schema = ", ".join(
        [*key_fields, "status string, n_shared_turns int", *encoded_fields]
    )
    return segmented.mapInArrow(encode_batches, schema).drop("prompt_mask")


def _compare_sides(pairs: DataFrame, template: ChatTemplate, *keys: str) -> DataFrame:
    """Annotate each row with whether and where its sides diverge, and whether each completion has a trainable turn."""

    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit("unknown"))
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    sides = (
        coalesce(transform(side, fill_nulls), array().cast(_TURNS_TYPE)).alias(side)
        for side in SIDES
    )
    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_shared = (array_position(turn_matches, False) - 1).cast("int")
    suffix_roles = [
        _drop_prefix(col(side)["role"], col("n_shared_turns")) for side in SIDES
    ]
    flag_cols = {
        "same_speaker": coalesce(
            get(suffix_roles[0], 0) == get(suffix_roles[1], 0), lit(False)
        ),
        "differs": col("chosen") != col("rejected"),
        **{
            f"{side}_trains": array_contains(roles, template.trained_role)
            for side, roles in zip(SIDES, suffix_roles)
        },
    }
    return (
        pairs.select(*keys, *sides)
        .withColumn("n_shared_turns", n_shared)
        .withColumns(flag_cols)
    )


def _merge_part_comparisons(compared: DataFrame, template: ChatTemplate) -> DataFrame:
    """Merge per-part comparisons into pair-level results. ``fork`` is the first part whose sides differ."""
    part = col("part")
    differing_part = when(col("differs"), col("part"))

    def has_trainable_turn(side: str) -> Column:
        last_trainable_part = F.max(
            when(array_contains(col(side)["role"], template.trained_role), part)
        )
        trainable_at_fork = min_by(f"{side}_trains", differing_part)
        return (
            trainable_at_fork | (last_trainable_part > F.min(differing_part))
        ).alias(f"{side}_trains")

    pair_summary = compared.groupBy("pair_id").agg(
        F.min(differing_part).alias("fork"),
        F.max("differs").alias("differs"),
        *map(has_trainable_turn, SIDES),
    )
    parts = salted_join(
        compared.drop(*pair_summary.columns[2:]), pair_summary, "pair_id", "part"
    )
    is_after_fork = coalesce(part > col("fork"), lit(False))
    updated_cols = {
        "n_shared_turns": when(is_after_fork, 0).otherwise(col("n_shared_turns")),
        "same_speaker": col("same_speaker") & ~is_after_fork,
    }
    return parts.withColumns(updated_cols).drop("fork")


def _build_segments(
    compared: DataFrame, template: ChatTemplate, *keys: str
) -> DataFrame:
    """Compute each row's ``status`` and build the ``prompt``, ``chosen`` and ``rejected`` segment arrays."""
    status = when(~col("differs"), "identical").when(
        col("chosen_trains") & col("rejected_trains"), "ok"
    )
    n_shared = col("n_shared_turns")
    header_len = _PER_HEADER * col("same_speaker").cast("int")
    prefix_segments = template.segments(F.slice("chosen", 1, n_shared + 1))
    return compared.select(
        *keys,
        status.otherwise("one_sided").alias("status"),
        n_shared,
        F.slice(prefix_segments, 1, _PER_TURN * n_shared + header_len).alias("prompt"),
        *(
            _drop_prefix(
                template.segments(_drop_prefix(col(side), n_shared)), header_len
            ).alias(side)
            for side in SIDES
        ),
    )


def _drop_prefix(values: Column, prefix_len: Column) -> Column:
    return F.slice(values, prefix_len + 1, size(values))


def _encode_segments(
    rows: pa.ListArray, encoder: Encoder, template: ChatTemplate
) -> tuple[pa.Array, ...]:
    """Return the concatenated text, token ids and loss mask for each row's segments."""
    segments = pa.RecordBatch.from_struct_array(rows.flatten())
    n_segments = rows.value_lengths().to_numpy()
    markers = segments["marker"].to_numpy()
    encoded_content = (
        encoder.encode(batch["text"])
        for batch in rebatch_by_text_size([segments.filter(markers < 0)])
    )
    all_ids, counts = map(
        np.concatenate, zip(encoder.encode_markers(template.markers), *encoded_content)
    )
    indices = np.where(
        markers < 0, len(template.markers) + np.cumsum(markers < 0) - 1, markers
    )
    ids = all_ids[
        positions_in_runs(counts[indices], counts_to_offsets(counts)[indices])
    ]
    n_ids = counts[indices]
    mask = np.repeat(segments["trained"].to_numpy(zero_copy_only=False), n_ids)
    lengths = sum_runs(n_ids, n_segments)
    text = pc.binary_join(
        list_column(segments["text"].cast(pa.string()), n_segments), ""
    )
    return text, list_column(ids.astype(np.int32), lengths), list_column(mask, lengths)
