import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, spark_partition_id

from fitloom.functions.sizes import estimate_row_bytes
from fitloom.operators import key_ranges, ordering, side_tables
from fitloom.operators.key_ranges import RANGE_COLUMN, Descending, KeyRanges
from fitloom.operators.ordering import (
    first_per_group,
    head_row,
    with_group_position,
    with_row_index,
    sort_by,
    take_first,
    zip_by_position,
)
from tests.support import (
    ADVISORY_PARTITION_SIZE_CONF,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
    get_physical_plan,
)

N_ROWS = 20_000

KEYS_WITH_TIES = {
    "integer": "if(id % 3 = 0, NULL, id % 5)",
    "double": "element_at(array(double('NaN'), double('-inf'), -0D, 0D, 1 / 3, NULL, id / 7), int(id % 7) + 1)",
    "string": """concat('é"', id % 40)""",
    "timestamp": "timestamp_micros(id % 2500)",
    "list": "array(id % 2, id % 3)",
}


@pytest.fixture(scope="module")
def shuffled(spark):
    """Return unordered rows with sparse 64-bit IDs, both positive and negative."""
    return (
        spark.range(N_ROWS).selectExpr("id", "xxhash64(id) AS sparse_id").repartition(5)
    )


def get_partition_row_counts(df):
    return column(df.groupBy(spark_partition_id()).count(), "count")


def test_row_index_is_contiguous_with_balanced_partitions(shuffled):
    indexed_df = with_row_index(shuffled, "sparse_id")
    assert column(indexed_df.orderBy("sparse_id"), "row_idx") == list(range(N_ROWS))
    assert max(get_partition_row_counts(indexed_df.filter("row_idx >= 0"))) < N_ROWS / 4


def get_partition_bytes(indexed_df):
    return column(
        indexed_df.filter("row_idx >= 0")
        .groupBy(spark_partition_id())
        .agg(expr("sum(len(text)) AS n")),
        "n",
    )


def test_max_partition_size_stays_bounded_as_data_grows(spark, settings):
    def get_max_partition_bytes(n_rows):
        df = spark.range(n_rows).selectExpr(
            "xxhash64(id) AS key", "repeat('x', int(id % 2000)) AS text"
        )
        return max(get_partition_bytes(with_row_index(df, "key")))

    settings(ADVISORY_PARTITION_SIZE_CONF, "200k")
    assert (
        max(get_max_partition_bytes(2000), get_max_partition_bytes(20_000))
        < 1.5 * 200_000
    )


def test_adjacent_large_rows_are_split_across_ranges(spark, settings):
    settings(ADVISORY_PARTITION_SIZE_CONF, "1MB")
    df = spark.range(N_ROWS).selectExpr(
        "id", "repeat('x', if(id BETWEEN 500 AND 899, 50000, 5)) AS text"
    )
    indexed_df = with_row_index(df, "id")
    assert (
        max(get_partition_bytes(indexed_df)) < 1.5 * 2**20
        and indexed_df.filter("id != row_idx").isEmpty()
    )


def test_ranges_stay_balanced_when_sample_exceeds_size_limit(
    shuffled, settings, monkeypatch
):
    monkeypatch.setattr(key_ranges, "_MAX_CANDIDATES", 200)
    settings(ADVISORY_PARTITION_SIZE_CONF, 100 * 24)
    sizes = column(
        KeyRanges(shuffled, "sparse_id").tagged().groupBy(RANGE_COLUMN).count(), "count"
    )
    assert sum(sizes) == N_ROWS and max(sizes) < 300


def test_estimate_row_bytes_handles_nested_and_null_values(spark):
    values = (
        "1 AS n",
        "'é' AS `a.b`",
        "array(1D, 2D)",
        "array(array('abc'), NULL)",
        "map('k', struct(binary('xy')))",
    )
    df = spark.sql(
        f"SELECT {', '.join(values)} UNION ALL SELECT NULL, NULL, NULL, NULL, NULL"
    )
    assert column(df.select(estimate_row_bytes(df).alias("size")), "size") == [
        8 + 8 + 10 + 24 + 35 + 43,
        8 * 7,
    ]


def test_row_index_shuffles_once(spark):
    plan = get_physical_plan(
        with_row_index(spark.range(N_ROWS).selectExpr("-id AS key"), "key")
    )
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_sort_by_preserves_columns_with_internal_or_dotted_names(spark):
    df = spark.range(9).selectExpr(
        "id % 3 AS _RANGE", "id AS _key0", "'x' AS _cut", "-id AS `a.b`", "0 AS _key1"
    )
    result = sort_by(df, "_RANGE", "_key0", descending=True, name="_key1")
    assert result.columns == df.columns
    assert result.collect() == [
        (n % 3, n, "x", -n, pos) for pos, n in enumerate([2, 5, 8, 1, 4, 7, 0, 3, 6])
    ]


def test_row_index_is_deterministic_under_task_retries(shuffled):
    expected = with_row_index(shuffled, "sparse_id").collect()
    assert_same_rows(
        with_row_index(inject_first_attempt_failure(shuffled), "sparse_id").collect(),
        expected,
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("key", KEYS_WITH_TIES.values(), ids=KEYS_WITH_TIES)
def test_sort_by_is_stable_and_splits_ties_across_partitions(shuffled, key, descending):
    key = expr(key)
    result = sort_by(shuffled, key, "sparse_id", descending)
    expected = column(
        shuffled.orderBy(key.desc() if descending else key, "sparse_id"), "id"
    )
    assert [(row.sort_pos, row.id) for row in result.collect()] == list(
        enumerate(expected)
    )
    assert result.columns == ["id", "sparse_id", "sort_pos"]
    assert max(get_partition_row_counts(result.filter("sort_pos >= 0"))) < N_ROWS / 4


def test_weighted_positions_are_running_totals(shuffled):
    weighted_df = shuffled.withColumn("size", col("id") % 4 * 2**32)
    preceding_total = F.sum("size").over(Window.orderBy("sparse_id")) - col("size")
    indexed_df = KeyRanges(weighted_df, "sparse_id", weight="size").numbered("start")
    assert_same_rows(
        indexed_df.collect(), weighted_df.withColumn("start", preceding_total).collect()
    )


@pytest.mark.parametrize("n", [-1, 0, 3, ordering._MAX_TOP_ROWS + 1, N_ROWS + 5])
def test_take_first(shuffled, n):
    rows = take_first(shuffled, n, Descending("id")).select("sort_pos", "id").collect()
    assert sorted(rows) == [(pos, N_ROWS - 1 - pos) for pos in range(min(n, N_ROWS))]


def test_head_row(shuffled):
    assert column(head_row(shuffled, Descending("id")), "id") == [N_ROWS - 1]
    assert head_row(shuffled.filter("id < 0"), "id").collect() == []


@pytest.mark.parametrize(("n_left", "n_right"), [(3000, 5000), (5000, 3), (0, 4)])
def test_zip_by_position_truncates_to_shorter_input(spark, n_left, n_right):
    left = spark.range(n_left).selectExpr("id * 3 AS a")
    right = spark.range(n_right).selectExpr("-id AS b")
    pairs = zip_by_position(left, "a", right, Descending("b")).collect()
    assert sorted(pairs) == [
        (pos, 3 * pos, -pos) for pos in range(min(n_left, n_right))
    ]


def test_position_lookup_does_not_reshuffle_indexed_rows(spark):
    positions_df = (
        spark.range(2 * N_ROWS).selectExpr("id * 7 % 30000 AS at").hint("merge")
    )
    matched_df = KeyRanges(
        spark.range(N_ROWS).selectExpr("-id AS key"), Descending("key")
    ).look_up(positions_df, "at")
    assert get_physical_plan(matched_df).count("Exchange") == 2
    assert sorted(matched_df.collect()) == sorted(
        (pos, -pos) for pos in column(positions_df, "at") if pos < N_ROWS
    )


def test_plan_size_stays_bounded_with_many_ranges(spark, settings):
    settings(ADVISORY_PARTITION_SIZE_CONF, 20 * 24)
    ranges = KeyRanges(
        spark.range(200_000).selectExpr("id % 3 AS tie", "id"), Descending("tie"), "id"
    )
    assert (
        len(get_physical_plan(ranges.look_up(spark.range(10**9).toDF("at"), "at")))
        < 1_000_000
    )

    range_ids = column(
        ranges.tagged().orderBy(desc("tie"), "id").select(RANGE_COLUMN), RANGE_COLUMN
    )
    assert range_ids == sorted(range_ids) and len(set(range_ids)) > 9000


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = first_per_group(
        spark.range(N_ROWS).selectExpr("id", "id % 2 AS parity"), "parity", 2, "id"
    )
    assert sorted(top_df.collect()) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    plan = get_physical_plan(top_df)
    assert plan.index("Exchange") < plan.index("2, Partial")


def test_first_per_group_with_large_limit(shuffled):
    top_df = first_per_group(
        shuffled.withColumn("parity", col("id") % 2), "parity", 1100, "id"
    )
    assert sorted(top_df.select("id", "place").collect()) == [
        (key, key // 2 + 1) for key in range(2200)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_with_group_position_matches_window_functions(
    shuffled, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(side_tables, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = shuffled.withColumn("source", expr("if(id % 3 = 0, NULL, id % 50)"))
    window = Window.partitionBy("source")
    expected = df.select(
        "id", row_number().over(window.orderBy("id")) - 1, count("*").over(window)
    )
    indexed_df = with_group_position(df, ["source"], expr("id div 1000"), ["id"])
    assert_same_rows(
        indexed_df.select("id", "group_pos", "group_size").collect(), expected.collect()
    )
