"""Skew-tolerant joins to lookup tables of any size, for when one join key may account for most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from fitloom.operators.side_tables import fits_broadcast
from fitloom.workspace import get_shuffle_partitions


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have at most one row per ``join_key``.

    Rows are salted with a hash of ``salt_by`` to spread each key across many tasks. A lookup row is replicated only for
    the salt values that occur with its key, so infrequent keys add almost no overhead.
    """
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small enough and using :func:`salted_join` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, salt_by, how)
