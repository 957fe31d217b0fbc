"""Aggregation operators: ordered reduction, custom aggregation, grouping and vector sums."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from fitloom.errors import EmptyInputError
from fitloom.functions.vectors import UNROLLED_WIDTH, quoted, require_vector
from fitloom.operators.key_ranges import RANGE_COLUMN, KeyRanges, SortKey
from fitloom.operators.ordering import with_group_position
from fitloom.workspace import get_partition_count

State = TypeVar("State")

_RUN_LENGTH = 4096
_MERGE_FAN_IN = 32
# Decimal precision grows by one digit per addition, up to the maximum of 38.
_MAX_WIDENINGS = 40


def reduce_rows(
    df: DataFrame,
    value: Column,
    operator: Callable[[Column, Column], Column],
    *order: SortKey,
    result_type: DataType | str | None = None,
) -> DataFrame:
    """Reduce ``value``, of any type, across all rows in sort order and return one row with the column ``value``.

    ``operator`` must be associative but need not be commutative. Values and results are cast to ``result_type``, which
    defaults to the operator's widened output type. This is a parallel tree reduction over runs of consecutive rows, so
    no group ever holds more than one run. Raises ``EmptyInputError`` if ``df`` is empty. To reduce with a Python
    function, see :func:`reduce_values`.
    """
    ranges = _ranges_to_reduce(df, order)
    result_type = (
        _widest_type(df.select(value.alias("value")), operator)
        if result_type is None
        else result_type
    )

    def reduce_runs(partials: DataFrame, span: int, *group_cols: str) -> DataFrame:
        run = _collect_sorted_structs(partials, "_pos", "value")["value"]
        runs = partials.groupBy(*group_cols, expr(f"_pos div {span}")).agg(
            F.min("_pos").alias("_pos"), run.alias("run")
        )
        tail = F.slice("run", 2, array_size("run"))
        reduced = F.reduce(
            tail, get("run", 0), lambda acc, x: operator(acc, x).cast(result_type)
        )
        return runs.select("_pos", reduced.alias("value"))

    span = _RUN_LENGTH
    values = ranges.numbered("_pos", keep_range=True).withColumn(
        "value", value.cast(result_type)
    )
    # Group the first level by range to reuse the existing partitioning.
    partials = reduce_runs(values, span, RANGE_COLUMN)
    while True:
        span *= _RUN_LENGTH
        partials = reduce_runs(partials, span)
        if span >= ranges.n_rows:
            return partials.select("value")


def reduce_values(
    df: DataFrame,
    values: Callable[[pa.RecordBatch], Iterable[State]],
    operator: Callable[[State, State], State],
    finalize: Callable[[State], pa.RecordBatch],
    schema: str,
    *order: SortKey,
) -> DataFrame:
    """Reduce arbitrary Python values in sort order and convert the result to rows with ``finalize``.

    ``values`` receives a sorted batch of consecutive rows, indexed by ``row_idx``, and returns their values in order:
    either one per row, like ``pa.RecordBatch.to_pylist``, or fewer if pre-aggregated. ``operator`` must be associative
    but need not be commutative. Each task reduces one key range, and the partial results are tree-reduced on the
    executors. Raises ``EmptyInputError`` if ``df`` is empty.
    """

    def make_reducer(
        extract_values: Callable[[pa.RecordBatch], Iterable[State]],
    ) -> Callable:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first in batches:
                result = reduce(
                    operator,
                    chain.from_iterable(map(extract_values, chain([first], batches))),
                )
                yield pa.record_batch(
                    {
                        RANGE_COLUMN: first[RANGE_COLUMN][:1],
                        "result": [cloudpickle.dumps(result)],
                    }
                )

        return reduce_partition

    def deserialize(batch: pa.RecordBatch) -> Iterator[State]:
        return map(cloudpickle.loads, batch["result"].to_pylist())

    ranges = _ranges_to_reduce(df, order)
    partial_schema = f"{RANGE_COLUMN} int, result binary"
    sorted_df = ranges.numbered(keep_range=True)
    n_partitions = len(ranges)
    partials = sorted_df.mapInArrow(
        make_reducer(lambda batch: values(batch.drop_columns(RANGE_COLUMN))),
        partial_schema,
    )
    while n_partitions > 1:
        n_partitions = -(-n_partitions // _MERGE_FAN_IN)
        runs = partials.withColumns(
            {
                "_place": col(RANGE_COLUMN),
                RANGE_COLUMN: expr(f"int({RANGE_COLUMN} div {_MERGE_FAN_IN})"),
            }
        )
        sorted_df = runs.repartitionById(
            n_partitions, RANGE_COLUMN
        ).sortWithinPartitions("_place")
        partials = sorted_df.mapInArrow(make_reducer(deserialize), partial_schema)
    return partials.mapInArrow(
        lambda batches: map(finalize, chain.from_iterable(map(deserialize, batches))),
        schema,
    )


def aggregate_rows(
    df: DataFrame,
    zero: State,
    fold: Callable[[State, pa.RecordBatch], State],
    merge: Callable[[State, State], State],
    finalize: Callable[[State], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate all rows into an arbitrary Python state and convert it to rows with ``finalize``.

    Each task folds its Arrow batches into its own copy of ``zero``. The partial states are then merged on the executors
    by tree aggregation, with at most 32 states per task. ``merge`` must be associative and commutative, with ``zero``
    as its identity. To use a per-row fold function, see :func:`make_batch_fold`.
    """

    def serialize_state(state: State) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"state": [cloudpickle.dumps(state)]})

    def merge_states(batches: Iterator[pa.RecordBatch]) -> State:
        states = (
            cloudpickle.loads(state)
            for batch in batches
            for state in batch["state"].to_pylist()
            if state
        )
        return reduce(merge, states, copy.deepcopy(zero))

    spark = df.sparkSession
    states = df.mapInArrow(
        lambda batches: serialize_state(reduce(fold, batches, copy.deepcopy(zero))),
        "state binary",
    )
    n_states = get_partition_count(df)
    while n_states > _MERGE_FAN_IN:
        n_states = -(-n_states // _MERGE_FAN_IN)
        partitioned = states.withColumn(
            "merger", spark_partition_id() % n_states
        ).repartitionById(n_states, "merger")
        states = partitioned.mapInArrow(
            lambda batches: serialize_state(merge_states(batches)), "state binary"
        )
    # A DataFrame with no partitions produces no states; add a null state so the final merge still runs.
    states = states.union(spark.sql("SELECT binary(NULL)"))
    return states.repartition(1).mapInArrow(
        lambda batches: iter([finalize(merge_states(batches))]), schema
    )


def make_batch_fold(
    row_fold: Callable[[State, dict], State],
) -> Callable[[State, pa.RecordBatch], State]:
    """Adapt a per-row fold function, which takes rows as dicts, to the batch fold that ``aggregate_rows`` expects."""
    return lambda state, batch: reduce(row_fold, batch.to_pylist(), state)


def group_collect(
    df: DataFrame, keys: Mapping[str, Column], order: str, list_cols: Mapping[str, str]
) -> DataFrame:
    """Group by the ``keys`` expressions and return ``n_rows`` and a list per ``list_cols`` entry, sorted by ``order``.

    Each range of ``order`` is collected and sorted separately before the partial lists are concatenated, which
    distributes the work for skewed groups. Each group's result must still fit in one Spark row (2 GB);
    :func:`group_chunks` has no such limit.
    """
    ranges = KeyRanges(df.withColumns(dict(keys)), order)
    partials = collect_sorted_lists(
        ranges.tagged(), [*keys, RANGE_COLUMN], order, list_cols
    )
    sorted_partials = _collect_sorted_structs(partials, RANGE_COLUMN, *list_cols)
    groups = partials.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), sorted_partials.alias("_pieces")
    )
    return groups.select(
        *keys,
        "n_rows",
        *(flatten(col("_pieces")[name]).alias(name) for name in list_cols),
    )


def group_chunks(
    df: DataFrame,
    keys: Mapping[str, Column],
    order: str,
    list_cols: Mapping[str, str],
    chunk_rows: int,
) -> DataFrame:
    """Like :func:`group_collect`, but split groups of any size into bounded chunks with a 0-based ``chunk_no``.

    Every chunk except the last in its group contains exactly ``chunk_rows`` rows.
    """
    if chunk_rows < 1:
        raise ValueError(f"a chunk needs at least one row, not {chunk_rows}")
    tagged = KeyRanges(df.withColumns(dict(keys)), order).tagged()
    numbered = with_group_position(tagged, list(keys), col(RANGE_COLUMN), [order])
    chunked = numbered.withColumn("chunk_no", expr(f"group_pos div {chunk_rows}"))
    return collect_sorted_lists(chunked, [*keys, "chunk_no"], order, list_cols)


def vector_sum(
    df: DataFrame,
    vector_col: str,
    width: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Validate vectors and return ``n_rows`` and their element-wise sum ``total``, optionally grouped by ``by``.

    If ``weight`` is set, each vector is first multiplied by that column. Partial aggregation runs before the shuffle,
    so key skew is not a problem.
    """
    df = df.withColumn(vector_col, require_vector(vector_col, width))
    factor = f"{quoted(weight)} * " if weight else ""
    if width <= UNROLLED_WIDTH:
        sums = ", ".join(
            f"coalesce(sum({factor}get({quoted(vector_col)}, {pos})), 0D)"
            for pos in range(width)
        )
        return df.groupBy(*by).agg(
            count("*").alias("n_rows"), expr(f"array({sums})").alias("total")
        )
    exploded = df.select("*", posexplode(vector_col).alias("_pos", "_value"))
    sums = exploded.groupBy(*by, "_pos").agg(
        count("*").alias("_count"), expr(f"sum({factor}_value) AS _sum")
    )
    total = sort_array(collect_list(struct("_pos", "_sum")))["_sum"]
    return sums.groupBy(*by).agg(
        coalesce(F.max("_count"), lit(0)).alias("n_rows"),
        when(count("*") > 0, total)
        .otherwise(array_repeat(lit(0.0), width))
        .alias("total"),
    )


def vector_mean(
    df: DataFrame, vector_col: str, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Validate vectors and return ``n_rows`` and their element-wise ``mean``, optionally grouped by ``by``."""
    mean = transform("total", lambda total: try_divide(total, col("n_rows")))
    return vector_sum(df, vector_col, width, by).select(
        *by, "n_rows", mean.alias("mean")
    )


def collect_sorted_lists(
    df: DataFrame, by: Sequence[str], order: str, list_cols: Mapping[str, str]
) -> DataFrame:
    """Collect groups of bounded size into lists sorted by ``order``."""
    fields = col(order).alias("_order"), *(
        col(column).alias(name) for name, column in list_cols.items()
    )
    # collect_list does not reduce the data size, so repartition first to avoid a wasted partial aggregation.
    grouped = df.repartition(*by).groupBy(*by)
    groups = grouped.agg(
        count("*").alias("n_rows"),
        _collect_sorted_structs(df, *fields).alias("_entries"),
    )
    return groups.select(
        *by, "n_rows", *(col("_entries")[name].alias(name) for name in list_cols)
    )


def _collect_sorted_structs(df: DataFrame, *fields: Column | str) -> Column:
    """Return an aggregate that collects ``fields`` as structs sorted by the first field, which must be unique."""
    entries = collect_list(struct(*fields))
    entry_schema = df.select(*fields).schema
    if _is_orderable(entry_schema):
        return sort_array(entries)
    # A comparator is slower, but does not require the other fields to be orderable.
    sort_key = entry_schema.names[0]
    return array_sort(
        entries,
        lambda a, b: when(a[sort_key] > b[sort_key], 1)
        .when(a[sort_key] < b[sort_key], -1)
        .otherwise(0),
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _widest_type(
    values: DataFrame, operator: Callable[[Column, Column], Column]
) -> DataType:
    """Infer the result type by applying ``operator`` to ``value`` until the type stops changing."""
    data_type = values.schema["value"].dataType
    for _ in range(_MAX_WIDENINGS):
        empty_df = values.sparkSession.range(0).select(
            lit(None).cast(data_type).alias("value")
        )
        (result_field,) = empty_df.select(
            operator(col("value"), col("value"))
        ).schema.toNullable()
        if result_field.dataType == data_type:
            return data_type
        data_type = result_field.dataType
    raise ValueError(
        "the operator keeps changing the type of its values; give a result_type"
    )


def _ranges_to_reduce(df: DataFrame, order: Sequence[SortKey]) -> KeyRanges:
    ranges = KeyRanges(df, *order)
    if not ranges.n_rows:
        raise EmptyInputError("cannot reduce a table without rows")
    return ranges
