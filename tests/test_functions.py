import datetime as dt

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import expr, lit

from fitloom.functions.constants import typed_literal
from fitloom.functions.dates import utc_day
from fitloom.functions.matrices import (
    nearest_center_indices,
    squared_distances,
    sum_by_label,
)
from fitloom.functions.tickets import ticket, sampling_hash_sql, compute_sampling_hashes
from fitloom.functions.vectors import (
    UNROLLED_WIDTH,
    dot,
    is_finite,
    is_vector,
    norm,
    squared_distance,
)
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.handmade import BAD_NUMBERS, at, make_bad_vectors
from tests.support import column


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def evaluate(spark, values, data_type, expression):
    df = create_small_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return column(df.select(expression.alias("result")), "result")


def test_is_finite(spark):
    assert (
        evaluate(spark, [0.0, -1e308, *BAD_NUMBERS], "double", is_finite("v"))
        == [True, True] + [False] * 4
    )


@pytest.mark.parametrize("data_type", ["array<double>", "array<float>"])
def test_is_vector_accepts_only_valid_vectors(spark, either_ansi_mode, data_type):
    results = evaluate(
        spark, [[1.0, -0.0, 3e38], *make_bad_vectors(3)], data_type, is_vector("v", 3)
    )
    assert results == [True] + [False] * len(make_bad_vectors(3))


def test_norm(spark):
    vectors = [[3.0, -4.0], [], None, *([1.0, bad_value] for bad_value in BAD_NUMBERS)]
    assert (
        evaluate(spark, vectors, "array<double>", norm("v")) == [5.0, 0.0] + [None] * 5
    )


@pytest.mark.parametrize("width", [1, UNROLLED_WIDTH, UNROLLED_WIDTH + 1])
def test_float_vector_arithmetic_uses_double_precision(spark, width):
    a, b = np.random.default_rng(width).normal(size=(2, width)).astype(np.float32)
    df = create_small_dataframe(
        spark, [(a, b)], "a array<float>, `odd name` array<float>"
    )
    result = df.select(
        dot("a", "odd name", width), squared_distance("a", "odd name", width)
    ).first()
    a, b = a.astype(np.float64), b.astype(np.float64)
    assert tuple(result) == pytest.approx((a @ b, (a - b) @ (a - b)), rel=1e-13)


def test_utc_day_ignores_the_session_time_zone(spark):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
    days = evaluate(
        spark,
        [at(0), at(0.999), at(-1e-9), before_epoch, None],
        "timestamp",
        utc_day("v"),
    )
    assert days == [
        dt.date(2025, 3, 1),
        dt.date(2025, 3, 1),
        dt.date(2025, 2, 28),
        dt.date(1969, 12, 31),
        None,
    ]


def test_typed_literal_preserves_full_precision(spark):
    doubles = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    integers = [2**63 - 1, -(2**63)]
    row = (
        spark.range(1)
        .select(
            typed_literal(doubles, "array<double>"),
            typed_literal(integers, "array<bigint>"),
        )
        .first()
    )
    assert tuple(row) == (doubles, integers)


def test_sampling_hashes_match_reference_for_same_seed_draw_and_key(spark):
    keys = [0, 1, -5, 2**63 - 1]
    assert evaluate(spark, keys, "bigint", ticket("v", -7, lit(3))) == [
        plain.ticket(key, -7, 3) for key in keys
    ]
    assert evaluate(spark, keys, "bigint", expr(sampling_hash_sql("v", -7, 3))) == [
        plain.ticket(key, -7, 3) for key in keys
    ]
    assert compute_sampling_hashes(np.array(keys), -7, 3).tolist() == [
        plain.ticket(key, -7, 3) for key in keys
    ]


GRID_COORDINATES = st.integers(-3, 3).map(float)


@given(
    arrays(float, (20, 3), elements=GRID_COORDINATES),
    arrays(float, (5, 3), elements=GRID_COORDINATES),
    st.sampled_from([0, 1e9, -1e14]),
)
def test_nearest_center_indices_is_exact_for_ties_and_large_offsets(
    points, centers, offset
):
    expected, _ = plain.assign_nearest_centers(points, dict(enumerate(centers)))
    assert (
        nearest_center_indices(points + offset, centers + offset).tolist()
        == expected.tolist()
    )


def test_nearest_center_indices_handles_norm_overflow():
    centers = np.array([[1e200, 0.0], [1e200, 3.0]])
    assert nearest_center_indices(
        np.array([[1e200, 2.0], [1e200, 1.0]]), centers
    ).tolist() == [1, 0]


@pytest.mark.parametrize("width", [3, 16, 65])
def test_squared_distances_are_independent_of_batch_size_and_position(width):
    point, center = np.random.default_rng(0).normal(size=(2, width))
    distances = [
        squared_distances(np.tile(point, (n, 1)), np.tile(center, (n, 1)))
        for n in (1, 2, 7, 10_000)
    ]
    assert len(set(np.concatenate(distances))) == 1


def test_sum_by_label():
    sums = sum_by_label(np.arange(6.0).reshape(3, 2), np.array([2, 0, 2]), 4)
    assert sums.tolist() == [[2, 3], [0, 0], [4, 6], [0, 0]]
