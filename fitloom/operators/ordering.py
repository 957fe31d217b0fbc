"""Row indexing, sorting and top-k selection. DataFrames are unordered, so every operation takes explicit sort keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
)

from fitloom.functions.vectors import quoted
from fitloom.operators.key_ranges import (
    Descending,
    KeyRanges,
    SortKey,
    is_working_column,
    key_value,
    sort_order,
)
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.workspace import materialize, get_shuffle_partitions

# A top-k merges its results in a single task, so larger limits use a full sort instead.
_MAX_TOP_ROWS = 10_000


def with_row_index(df: DataFrame, *keys: SortKey, name: str = "row_idx") -> DataFrame:
    """Add a consecutive, 0-based, 64-bit row index ordered by a unique sort key. Requires one shuffle.

    An existing column called ``name`` is replaced. All other columns are preserved regardless of their names.
    """
    if not any(map(is_working_column, [*df.columns, name])):
        return KeyRanges(df, *keys).numbered(name)
    keys_by_alias = {f"key{i}": key for i, key in enumerate(keys)}
    row_struct = struct(*map(quoted, df.drop(name).columns)).alias("row")
    wrapped_df = df.select(
        row_struct,
        *(key_value(key).alias(alias) for alias, key in keys_by_alias.items()),
    )
    sort_keys = (
        Descending(alias) if isinstance(key, Descending) else alias
        for alias, key in keys_by_alias.items()
    )
    return (
        KeyRanges(wrapped_df, *sort_keys)
        .numbered("position")
        .select("row.*", col("position").alias(name))
    )


def sort_by(
    df: DataFrame,
    key: Column | str,
    input_order: Column | str,
    descending: bool = False,
    name: str = "sort_pos",
) -> DataFrame:
    """Stable-sort by ``key``, breaking ties by the unique ``input_order``.

    Rows are returned in sorted order with their 0-based position.
    """
    return with_row_index(
        df, Descending(key) if descending else key, input_order, name=name
    )


def take_first(
    df: DataFrame, n: int, *keys: SortKey, name: str = "sort_pos"
) -> DataFrame:
    """Return up to the first ``n`` rows ordered by a unique sort key, with their 0-based position."""
    if n > _MAX_TOP_ROWS:
        return with_row_index(df, *keys, name=name).filter(col(name) < n)
    sort_cols = [sort_order(key) for key in keys]
    # Each task emits only its local top n rows, and only the global top n need an index.
    top_df = (
        df.orderBy(*sort_cols)
        .limit(max(n, 0))
        .coalesce(1)
        .sortWithinPartitions(*sort_cols)
    )
    return top_df.withColumn(name, monotonically_increasing_id())


def head_row(df: DataFrame, *keys: SortKey) -> DataFrame:
    """Return the first row ordered by ``keys``, or an empty DataFrame if the input is empty."""
    return df.orderBy(*map(sort_order, keys)).limit(1)


def zip_by_position(
    left: DataFrame, left_order: SortKey, right: DataFrame, right_order: SortKey
) -> DataFrame:
    """Join two DataFrames by row index, each ordered by its own unique key, truncating to the shorter one."""
    return KeyRanges(right, right_order).look_up(
        with_row_index(left, left_order), "row_idx"
    )


def first_per_group(
    df: DataFrame, group_col: str, n: int, *keys: SortKey, name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based rank.

    Spark pushes a small rank limit below the shuffle, so even a heavily skewed group shuffles only ``n`` rows per
    task. For a larger ``n``, the groups are salted and the limit is first applied to each salted partition.
    """

    def limit_per_partition(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*map(sort_order, keys))
        )
        return input_df.withColumn(name, rank).filter(col(name) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_partition(
            df,
            group_col,
            pmod(F.hash(*map(key_value, keys)), lit(get_shuffle_partitions(spark))),
        )
    return limit_per_partition(df, group_col)


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    sort_cols: Sequence[Column | str],
    limit: Column | None = None,
) -> DataFrame:
    """Add the 0-based index ``group_pos`` and ``group_size`` without sorting each group in a single task.

    ``bucket`` must be non-decreasing in ``sort_cols`` order. Rows are ranked within each bucket of a group and offset
    by the row count of earlier buckets, so a skewed group is spread over as many tasks as it has buckets. Null is
    treated as its own group. If ``limit``, an expression over ``group_size``, is given, only that many rows per group
    are returned and later buckets are never sorted.
    """
    bucketed_df = df.withColumns({"_group": struct(*group_cols), "_slot": bucket})
    group_window = Window.partitionBy("_group")
    offsets_df = (
        bucketed_df.groupBy("_group", "_slot")
        .count()
        .select(
            "_group",
            "_slot",
            (F.sum("count").over(group_window.orderBy("_slot")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    limit = col("group_size") if limit is None else limit
    offsets_df = broadcast_if_small(
        materialize(offsets_df.filter(col("_before") < limit))
    )
    position = (
        col("_before")
        + row_number().over(Window.partitionBy("_group", "_slot").orderBy(*sort_cols))
        - 1
    )
    indexed_df = bucketed_df.join(offsets_df, ["_group", "_slot"]).withColumn(
        "group_pos", position
    )
    return indexed_df.filter(col("group_pos") < limit).drop(
        "_group", "_slot", "_before"
    )
