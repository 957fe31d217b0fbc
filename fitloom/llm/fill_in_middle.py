"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split at *unit* boundaries into a prefix, middle and suffix, and the middle is moved to the end. A single
match of ``(unit)*`` against the full text finds all boundaries, since the ``regex`` library captures every repetition
of a group. The UDF returns only three integers; sampling and reordering are Column expressions and need no shuffle.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from fitloom.errors import InvalidInputError
from fitloom.functions.constants import prevent_inlining
from fitloom.llm.texts import select_texts_with_ids, use_small_batches

# A unit is a run of ASCII letters or any other single character.
SPLIT_UNIT_PATTERN = r"[A-Za-z]+|[^A-Za-z]"

_SPLIT_COLUMNS = ("n_units", "prefix_end", "middle_end")


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that mark the start of each segment.

    To keep parsing unambiguous, no token may contain or overlap another, or overlap itself.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        overlaps = (
            left.endswith(right[:n])
            for left, right in product(markers, markers)
            for n in range(1, len(right))
        )
        if any(left in right for left, right in permutations(markers, 2)) or any(
            overlaps
        ):
            raise ValueError(f"the markers {markers} could be mistaken for each other")


def fill_in_middle(
    docs: DataFrame,
    unit: str = SPLIT_UNIT_PATTERN,
    percent: int = 90,
    spm_percent: int = 20,
    markers: SentinelTokens = SentinelTokens(),
    seed: int = 1,
) -> DataFrame:
    """Return each document's ``n_units``, ``form``, transformed ``text``, and prefix and middle lengths in code points.

    About ``percent`` percent of texts are split at two uniformly sampled points and reordered. Of those,
    ``spm_percent`` percent use the ``spm`` format (suffix, prefix, middle) and the others ``psm``; any segment may be
    empty. The rest stay ``plain``, with null ``prefix_chars`` and ``middle_chars``, as do texts that are null, empty or
    contain a sentinel token. A text that repetitions of the ``unit`` pattern do not fully match raises an error.

    Random values are derived from the SHA-256 of ``seed:doc_id``, so duplicate rows all produce the same output. Texts
    are matched without truncation, rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows.
    """
    use_small_batches(docs.sparkSession)
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    text = col("text")
    prefix_end = col("cuts.prefix_end")
    middle_end = col("cuts.middle_end")
    with_splits = select_texts_with_ids(docs).withColumn(
        "cuts", prevent_inlining(_cuts(unit, text, *draws[:2]))
    )

    has_sentinel = (
        text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    is_plain = (text == "") | has_sentinel | (draws[2] % 100 >= percent)
    fim_format = (
        when(is_plain, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    prefix = concat(lit(markers.prefix), F.left(text, prefix_end))
    middle = concat(
        lit(markers.middle), substr(text, prefix_end + 1, middle_end - prefix_end)
    )
    suffix = concat(lit(markers.suffix), substr(text, middle_end + 1))
    is_transformed = col("form") != "plain"
    return with_splits.withColumn("form", fim_format).select(
        "doc_id",
        "cuts.n_units",
        "form",
        when(is_transformed, prefix_end).alias("prefix_chars"),
        when(is_transformed, middle_end - prefix_end).alias("middle_chars"),
        _select_by_format(
            concat(prefix, suffix, middle), concat(suffix, prefix, middle)
        ).alias("text"),
    )


def restore_text(markers: SentinelTokens = SentinelTokens()) -> Column:
    """Reconstruct the original text of a :func:`fill_in_middle` row using only its ``text`` and ``form``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index("text", end_token, 1), start_token, -1)

    prefix, suffix, middle = astuple(markers)
    middle_text = substring_index("text", middle, -1)
    return _select_by_format(
        concat(
            extract_between(prefix, suffix),
            middle_text,
            extract_between(suffix, middle),
        ),
        concat(
            extract_between(prefix, middle),
            middle_text,
            extract_between(suffix, prefix),
        ),
    )


def _select_by_format(psm: Column, spm: Column) -> Column:
    return (
        when(col("form") == "psm", psm)
        .when(col("form") == "spm", spm)
        .otherwise(col("text"))
    )


def _cuts(unit: str, text: Column, first_draw: Column, second_draw: Column) -> Column:
    """Return the text's unit count and the code point offsets of the two split points selected by the random draws."""
    # The possessive quantifier commits every 1,000 units, so the matcher does not keep backtracking state for each one.
    pattern = rf"(?:({unit}){{1,1000}}+)*"

    @arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_COLUMNS))
    def find_split_points(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        matcher = regex.compile(pattern, regex.DOTALL)
        splits = np.empty((len(_SPLIT_COLUMNS), len(texts)), np.int64)
        for row, (value, *draws) in enumerate(
            zip(
                texts.cast(pa.binary()),
                first_draws.to_pylist(),
                second_draws.to_pylist(),
            )
        ):
            match = matcher.fullmatch(value.as_py().decode(errors="replace"))
            if match is None:
                raise InvalidInputError(f"the units {unit!r} do not cover a text")
            boundaries = [0, *match.ends(1)]
            splits[:, row] = len(boundaries) - 1, *sorted(
                boundaries[draw % len(boundaries)] for draw in draws
            )
        return pa.StructArray.from_arrays(list(splits), _SPLIT_COLUMNS)

    return find_split_points(text, first_draw, second_draw)
