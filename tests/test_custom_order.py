from functools import cmp_to_key

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fitloom.operators import custom_order
from fitloom.operators.custom_order import natural_order, sort_with_comparator
from fitloom.sources.small_tables import create_small_dataframe
from tests.support import column, inject_first_attempt_failure, get_physical_plan


def by_concatenation(left, right):
    """Order numbers so that their concatenation is largest. This is a pairwise comparator with no sort key function."""
    return (f"{right}{left}" > f"{left}{right}") - (f"{right}{left}" < f"{left}{right}")


def test_natural_order_matches_hand_sorted_values():
    texts = [
        "",
        "0",
        "9",
        "9 ",
        "10",
        "9" * 5000,
        "\n",
        " 1",
        "-2",
        "-10",
        "B",
        "a2.5",
        "a2.10",
        "a10",
        "é",
        "٣",
        "🙂",
    ]
    assert sorted(reversed(texts), key=cmp_to_key(natural_order)) == texts
    assert natural_order("a007b", "a7b") == natural_order("00", "0") == 0


@pytest.mark.parametrize(
    ("part_bytes", "max_sample_bytes"),
    [(16 << 20, 32 << 20), (50_000, 1 << 20), (20_000, 1000)],
)
def test_sort_is_stable_regardless_of_partitioning(
    spark, monkeypatch, part_bytes, max_sample_bytes
):
    monkeypatch.setattr(custom_order, "_PART_BYTES", part_bytes)
    monkeypatch.setattr(custom_order, "_MAX_SAMPLE_BYTES", max_sample_bytes)
    rng = np.random.default_rng(0)
    numbers = np.where(
        rng.random(12_000) < 1 / 3,
        rng.choice([4, 44], 12_000),
        rng.integers(0, 999, 12_000),
    )
    df = inject_first_attempt_failure(
        create_small_dataframe(
            spark, enumerate(numbers), "id bigint, number bigint"
        ).repartition(5)
    )
    result = sort_with_comparator(df, col("number") * 2, by_concatenation, "id")
    assert get_physical_plan(result).count("Exchange") == 1
    assert get_physical_plan(result).count("MapInArrow") == 1 + (
        max_sample_bytes == 1000
    )
    expected = sorted(
        range(len(numbers)),
        key=lambda row_id: cmp_to_key(by_concatenation)(2 * numbers[row_id]),
    )
    assert result.collect() == [
        (row_id, numbers[row_id], position) for position, row_id in enumerate(expected)
    ]


def test_equal_keys_do_not_skew_partitions(spark):
    result = sort_with_comparator(spark.range(50_000), lit("same"), natural_order, "id")
    assert (
        max(column(result.groupBy(spark_partition_id()).count(), "count")) < 50_000 / 4
    )
    assert result.filter("id != sort_pos").isEmpty()


def test_sorts_nulls_first_and_preserves_other_columns(spark):
    df = create_small_dataframe(
        spark,
        [("b", 2), (None, 1), ("b", None), ("a", 3), (None, None)],
        "entry string, place int",
    )
    df = df.selectExpr(
        "*", "map('k', timestamp_micros(1)) AS `a.b`", "'mine' AS sort_pos", "0 AS row"
    )
    result = sort_with_comparator(df, "entry", natural_order, "place").collect()
    assert [(row.entry, row.place) for row in result] == [
        (None, None),
        (None, 1),
        ("a", 3),
        ("b", None),
        ("b", 2),
    ]
    assert [row[2:] for row in result] == [
        (df.first()[2], position, 0) for position in range(5)
    ]
