from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fitloom.errors import EmptyInputError, InvalidInputError
from fitloom.operators.blocks import count_blocks, pack_blocks, unpack_blocks
from fitloom.operators.minibatch import MiniBatches, minibatch
from fitloom.operators.sampling import (
    group_sample_size,
    sample_by_group,
    sample_exact_fraction,
    sample_n,
    sample_with_replacement,
    compute_sample_size,
)
from tests import brute_force as plain
from tests.support import column, inject_first_attempt_failure, get_physical_plan


def create_sequential_examples_df(spark, n_rows):
    return (
        spark.range(n_rows)
        .selectExpr("id", "double(id) AS target", "array(1D, -id) AS features")
        .repartition(3)
    )


@pytest.mark.parametrize(
    ("n_rows", "fraction", "expected"),
    [
        (10, 0.25, 3),
        (4, 0.1, 0),
        (5, 0.1, 1),
        (25, 0.1, 3),
        (50, 0.29, 15),
        (3, 1 / 3, 1),
        (10**15 + 5, 0.1, 10**14 + 1),
    ],
)
def test_sample_sizes_round_half_up(spark, n_rows, fraction, expected):
    assert compute_sample_size(n_rows, fraction) == expected
    assert spark.range(1).select(group_sample_size(lit(n_rows), fraction)).first()[
        0
    ] == max(1, expected)


@settings(max_examples=12)
@given(
    st.integers(0, 6000),
    st.floats(0, 1),
    st.integers(-(2**63), 2**63 - 1),
    st.integers(1, 7),
)
def test_sample_is_exact_and_independent_of_partitioning(
    spark, n_rows, fraction, seed, n_partitions
):
    sample_df = sample_exact_fraction(
        spark.range(n_rows).repartition(n_partitions), "id", fraction, seed
    )
    assert sorted(column(sample_df, "id")) == sorted(
        plain.sample_keys_by_hash(
            range(n_rows), compute_sample_size(n_rows, fraction), seed
        )
    )


@pytest.mark.parametrize("n", [1, 1_500_000, 2_999_999])
def test_large_sample_plan_has_no_shuffle_or_sort(spark, n):
    sample_df = sample_n(spark.range(3_000_000), "id", n)
    assert sample_df.count() == n
    assert "Exchange" not in get_physical_plan(
        sample_df
    ) and "Sort" not in get_physical_plan(sample_df)


def test_sample_is_deterministic_with_task_retries(spark):
    sample_df = sample_n(inject_first_attempt_failure(spark.range(900)), "id", 300)
    assert sorted(column(sample_df, "id")) == sorted(
        plain.sample_keys_by_hash(range(900), 300, 42)
    )


def test_sample_can_be_subsampled_with_same_seed(spark):
    sample_df = sample_exact_fraction(
        sample_exact_fraction(spark.range(50_000), "id", 0.1), "id", 0.5
    )
    assert sorted(column(sample_df, "id")) == sorted(
        plain.sample_keys_by_hash(range(50_000), 2500, 42)
    )


def test_sample_supports_string_keys(spark):
    assert (
        sample_n(spark.range(900).selectExpr("concat('row-', id) AS name"), "name", 77)
        .distinct()
        .count()
        == 77
    )


def test_sampling_raises_on_invalid_input(spark):
    with pytest.raises(InvalidInputError, match="11 different rows from 10"):
        sample_n(spark.range(10), "id", 11)
    with pytest.raises(InvalidInputError, match="not unique"):
        sample_n(spark.range(10).selectExpr("id div 2 AS id"), "id", 3)
    with pytest.raises(EmptyInputError):
        sample_with_replacement(spark.range(0), "id", n=1)
    with pytest.raises(ValueError, match="either"):
        sample_with_replacement(spark.range(5), "id", n=1, fraction=0.5)
    for fraction in (0, 1.5, float("nan")):
        with pytest.raises(ValueError, match="fraction"):
            minibatch(
                pack_blocks(create_sequential_examples_df(spark, 5), "id", 2),
                "block_no",
                fraction,
            )


def test_sample_with_replacement_can_exceed_input_size(spark):
    draws = sample_with_replacement(spark.range(3), "id", n=3000, seed=5).collect()
    assert sorted(row.draw_no for row in draws) == list(range(3000))
    assert list(Counter(row.id for row in draws).values()) == pytest.approx(
        [1000] * 3, abs=130
    )


def test_sample_by_group_with_skewed_null_key_and_single_row_groups(spark):
    groups = {
        None: range(0, 9000, 2),
        1: range(1, 8990, 2),
        **{key: [key] for key in range(8991, 9000, 2)},
    }
    df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 2 = 1 THEN if(id < 8990, 1, id) END AS source"
    )
    expected = {
        (key, source, len(keys))
        for source, keys in groups.items()
        for key in plain.sample_keys_by_hash(
            keys, max(1, compute_sample_size(len(keys), 0.3)), 9
        )
    }
    sampled_rows = sample_by_group(df, ["source"], "id", 0.3, seed=9).collect()
    assert len(sampled_rows) == len(expected) and set(sampled_rows) == expected


@pytest.mark.parametrize(
    ("n_rows", "block_size", "sizes", "fraction", "whole_blocks", "batch_rows"),
    [
        (1000, 10, [10] * 100, 0.1, True, 100),
        (1000, 100, [100] * 10, 0.1, True, 100),
        (1000, 100, [100] * 10, 0.01, False, 10),
        (1000, 200, [200] * 5, 0.1, False, 100),
        (25, 10, [13, 12], 0.01, False, 2),
        (29, 10, [15, 14], 0.1, False, 3),
        (19, 10, [19], 0.5, False, 10),
        (7, 10, [7], 1.0, True, 7),
    ],
)
def test_block_packing_and_minibatch_sampling(
    spark, n_rows, block_size, sizes, fraction, whole_blocks, batch_rows
):
    examples_df = create_sequential_examples_df(spark, n_rows)
    blocks_df = pack_blocks(examples_df, "id", block_size)
    ids_by_block = [
        range(block_no, n_rows, len(sizes)) for block_no in range(len(sizes))
    ]
    assert sorted(blocks_df.collect()) == [
        (block_no, size, list(row_ids), [[1, -row_id] for row_id in row_ids])
        for block_no, (size, row_ids) in enumerate(zip(sizes, ids_by_block))
    ]

    batches = MiniBatches.of(examples_df, "id", block_size, fraction)
    assert batches.whole_blocks == whole_blocks
    for batch in (
        unpack_blocks(minibatch(blocks_df, "block_no", fraction)).collect(),
        batches.select([1]).collect(),
    ):
        assert len({row.target for row in batch}) == len(batch) == batch_rows
        assert all(row.features[1] == -row.target for row in batch)
        n_sampled_blocks = (
            compute_sample_size(len(sizes), fraction) if whole_blocks else len(sizes)
        )
        assert len({row.block_no for row in batch}) == n_sampled_blocks


def test_count_blocks_rejects_zero_block_size():
    with pytest.raises(ValueError, match="at least one row"):
        count_blocks(10, 0)


@pytest.mark.parametrize("block_size", [2, 20])
def test_minibatch_sampling_is_uniform_and_independent_across_steps(spark, block_size):
    batches = MiniBatches.of(
        create_sequential_examples_df(spark, 60), "id", block_size, 0.2
    )
    sample_counts = np.zeros((2001, 60))
    for row in batches.select(range(2001)).collect():
        sample_counts[row.step, row.row_idx] += 1
    assert sample_counts[0].tolist() == [1] * 60
    assert set(sample_counts[1:].sum(axis=1)) == {12}
    assert sample_counts[1:].sum(axis=0) == pytest.approx(
        [400] * 60, abs=5 * (2000 * 0.2 * 0.8) ** 0.5
    )
    assert (sample_counts[1:-1] * sample_counts[2:]).mean() == pytest.approx(
        0.04, abs=0.004
    )
    # Rows 0 and 1 have the same offset in different blocks.
    assert (sample_counts[1:, 0] * sample_counts[1:, 1]).mean() == pytest.approx(
        0.04, abs=0.02
    )
