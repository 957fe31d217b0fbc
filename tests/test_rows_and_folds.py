import operator
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    expr,
    greatest,
    length,
    lit,
    map_concat,
    map_values,
    split,
)

from fitloom.errors import EmptyInputError
from fitloom.functions.vectors import UNROLLED_WIDTH
from fitloom.operators import folds
from fitloom.operators.folds import (
    aggregate_rows,
    group_chunks,
    group_collect,
    reduce_rows,
    reduce_values,
    make_batch_fold,
    vector_mean,
    vector_sum,
)
from fitloom.operators.rows import (
    explode_vectors,
    flat_map_records,
    flat_map_rows,
    map_records,
    map_rows,
)
from fitloom.operators.summaries import feature_summary, series_summary
from fitloom.sources.small_tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    column,
    inject_first_attempt_failure,
    measured_work,
    get_physical_plan,
)


def test_map_and_flat_map_with_column_expressions(spark):
    df = create_small_dataframe(spark, [(1, "a b"), (2, None)], "id int, text string")
    assert map_rows(
        df, lambda row: {"size": length(row.text)}, keep=["id"]
    ).collect() == [(1, 3), (2, None)]
    assert flat_map_rows(
        df, lambda row: split(row.text, " "), keep=["id"]
    ).collect() == [(1, 0, "a"), (1, 1, "b")]


def test_map_and_flat_map_with_python_functions(spark):
    def expand_record(record):
        yield from ({"left": i} for i in range(record["id"] * 9000))

    assert column(
        map_records(
            spark.range(3), lambda row: {"bits": bin(row["id"])}, "bits string"
        ),
        "bits",
    ) == [
        "0b0",
        "0b1",
        "0b10",
    ]
    assert (
        flat_map_records(spark.range(3).coalesce(1), expand_record, "left int").count()
        == 27_000
    )


def test_explode_vectors_returns_one_row_per_position(spark):
    exploded_df = explode_vectors(
        create_small_dataframe(
            spark, [(7, [1.5, None], "x")], "a int, v array<double>, z string"
        ),
        value="v",
    )
    assert exploded_df.columns == ["a", "pos", "value", "z"]
    assert exploded_df.collect() == [(7, 0, 1.5, "x"), (7, 1, None, "x")]


@pytest.mark.parametrize(
    ("n_rows", "run_length"), [(1, 4096), (9000, 4096), (2401, 7), (2402, 7)]
)
def test_reduce_rows_preserves_order_across_tree_levels(
    spark, monkeypatch, n_rows, run_length
):
    monkeypatch.setattr(folds, "_RUN_LENGTH", run_length)
    reduced_df = reduce_rows(
        spark.range(n_rows).repartition(4), col("id").cast("string"), concat, -col("id")
    )
    assert column(reduced_df, "value") == ["".join(map(str, reversed(range(n_rows))))]


def test_reduce_rows_supports_decimals_and_maps_across_tree_levels(spark, monkeypatch):
    monkeypatch.setattr(folds, "_RUN_LENGTH", 7)
    df = spark.range(400).repartition(4)
    large_decimal = expr("cast(99999000 + id + 0.25 AS decimal(10, 2))")
    assert column(reduce_rows(df, large_decimal, operator.add, "id"), "value") == [
        Decimal("39999679900.00")
    ]
    assert (
        reduce_rows(
            df, large_decimal, operator.add, "id", result_type="decimal(14,2)"
        ).dtypes[0][1]
        == "decimal(14,2)"
    )
    merged_df = reduce_rows(df, create_map(-col("id"), "id"), map_concat, "id")
    assert column(merged_df.select(map_values("value").alias("value")), "value") == [
        list(range(400))
    ]


@pytest.mark.parametrize(("n_rows", "fan_in"), [(1, 2), (25_000, 2), (25_000, 256)])
def test_reduce_values_preserves_order_with_task_retries(
    spark, monkeypatch, n_rows, fan_in
):
    def to_tuples(batch):
        return (((row["row_idx"], row["id"]),) for row in batch.to_pylist())

    def finalize(pairs):
        return pa.record_batch({"pairs": [pairs]})

    monkeypatch.setattr(folds, "_MERGE_FAN_IN", fan_in)
    df = inject_first_attempt_failure(spark.range(n_rows).repartition(4))
    schema = "pairs array<array<bigint>>"
    reduced_df = reduce_values(
        df, to_tuples, operator.add, finalize, schema, -col("id")
    )
    assert column(reduced_df, "pairs") == [
        [[row_idx, n_rows - 1 - row_idx] for row_idx in range(n_rows)]
    ]


def test_reduce_raises_on_empty_input(spark):
    with pytest.raises(EmptyInputError):
        reduce_values(
            spark.range(0),
            pa.RecordBatch.to_pylist,
            operator.or_,
            pa.record_batch,
            "id bigint",
            "id",
        )
    with pytest.raises(EmptyInputError):
        reduce_rows(spark.range(0), col("id"), greatest, "id")


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([4.0], (4, 4, 4, 4, 0, 0)),
        ([1.0, 2.0, 5.0], (1, 5, 1, 5, 0, 4)),
        ([0.0, 6.0, 2.0, 9.0, 8.0], (0, 8, 0, 9, 4, 18)),
    ],
)
def test_series_summary(spark, values, expected):
    assert series_summary(
        create_small_dataframe(spark, enumerate(values), "id int, v double"), "v", "id"
    ).collect() == [expected]


@pytest.mark.parametrize("fan_in", [2, 256])
@pytest.mark.parametrize("n_rows", [0, 1000])
def test_aggregate_rows_with_mutable_state_and_task_retries(
    spark, monkeypatch, fan_in, n_rows
):
    def count_digits(counts, row):
        counts.update(str(row["id"]))
        return counts

    def finalize(counts):
        return pa.record_batch({"sevens": [counts["7"]], "digits": [counts.total()]})

    monkeypatch.setattr(folds, "_MERGE_FAN_IN", fan_in)
    df = inject_first_attempt_failure(spark.range(n_rows))
    fold = make_batch_fold(count_digits)
    result_df = aggregate_rows(
        df, Counter(), fold, Counter.__add__, finalize, "sevens bigint, digits bigint"
    )
    assert result_df.collect() == [(300, 2890) if n_rows else (0, 0)]


def test_merge_tree_depends_on_input_partitions_not_shuffle_partitions(
    spark, monkeypatch
):
    def count_rows(df):
        def finalize(count):
            return pa.record_batch({"n": [count]})

        return aggregate_rows(
            df,
            0,
            lambda count, batch: count + len(batch),
            int.__add__,
            finalize,
            "n bigint",
        )

    plan = get_physical_plan(count_rows(spark.range(0, 10**6, 1, 40_000)))
    assert re.findall(r"Exchange shufflepartitionidpassthrough\(.*, (\d+)\)", plan) == [
        "2",
        "40",
        "1250",
    ]
    monkeypatch.setattr(folds, "_MERGE_FAN_IN", 4)
    with measured_work(spark) as metrics:
        assert count_rows(spark.range(0, 1000, 1, 70)).collect() == [(1000,)]
    assert metrics["most_fetched"] == 4


def test_feature_summary_variance_is_numerically_stable_with_large_mean(spark):
    df = spark.range(30_000).select(
        array(1e9 + col("id") % 3, lit(float("nan"))).alias("features")
    )
    expected = [
        (0, 30_000, 0, 1e9 + 1, 2 / 3, 1e9, 1e9 + 2),
        (1, 0, 30_000, None, None, None, None),
    ]
    assert_same_rows(feature_summary(df, 2).collect(), expected)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed, unordered DataFrame, its grouping key and the expected groups; half the rows have a null key."""
    df = spark.range(9000).selectExpr("id", "nullif(id % 4, 0) AS value").repartition(6)
    groups = {}
    for row_id in range(9000):
        groups.setdefault(row_id % 70 if row_id % 2 else None, []).append(row_id)
    return df, {"key": expr("if(id % 2 = 1, id % 70, NULL)")}, groups


def test_group_collect(lopsided):
    df, keys, groups = lopsided
    expected = [
        (key, len(ids), ids, [i % 4 or None for i in ids])
        for key, ids in groups.items()
    ]
    assert_same_rows(
        group_collect(df, keys, "id", {"ids": "id", "values": "value"}).collect(),
        expected,
    )


def test_group_chunks(lopsided):
    df, keys, groups = lopsided
    chunks = [
        (key, i // 100, ids[i : i + 100])
        for key, ids in groups.items()
        for i in range(0, len(ids), 100)
    ]
    expected = [(key, chunk_no, len(ids), ids) for key, chunk_no, ids in chunks]
    assert_same_rows(
        group_chunks(df, keys, "id", {"ids": "id"}, chunk_rows=100).collect(), expected
    )


def test_grouping_supports_non_orderable_value_columns(spark):
    df = spark.range(6).selectExpr("id", "map('k', -id) AS tags").repartition(3)
    keys = {"key": col("id") % 2}
    tags = [[{"k": -n} for n in range(key, 6, 2)] for key in range(2)]
    assert sorted(group_collect(df, keys, "id", {"all": "tags"}).collect()) == [
        (0, 3, tags[0]),
        (1, 3, tags[1]),
    ]
    chunks_df = group_chunks(df, keys, "id", {"all": "tags"}, chunk_rows=2).filter(
        "key = 1"
    )
    assert sorted(chunks_df.collect()) == [
        (1, 0, 2, tags[1][:2]),
        (1, 1, 1, tags[1][2:]),
    ]


@pytest.mark.parametrize("width", [2, UNROLLED_WIDTH + 1])
def test_vector_sum_and_mean(spark, width):
    matrix = np.random.default_rng(0).normal(size=(9, width))
    df = create_small_dataframe(
        spark, zip([1, None, None] * 3, matrix), "key int, v array<double>"
    )
    null_key_vectors = np.delete(matrix, [0, 3, 6], axis=0)
    expected = [
        (1, 3, matrix[::3].sum(axis=0).tolist()),
        (None, 6, null_key_vectors.sum(axis=0).tolist()),
    ]
    assert_same_rows(vector_sum(df, "v", width, ["key"]).collect(), expected)
    assert_same_rows(
        vector_mean(df, "v", width).collect(), [(9, matrix.mean(axis=0).tolist())]
    )
    assert vector_sum(df.filter("key = 5"), "v", width).collect() == [
        (0, [0.0] * width)
    ]
