import numpy as np
import pytest

from fitloom.operators import side_tables
from fitloom.operators.key_sets import KeySet
from fitloom.sources.small_tables import create_small_dataframe
from tests.support import measured_work, get_physical_plan


@pytest.mark.parametrize(
    "max_broadcast_rows",
    [1000, 30, 3, 0],
    ids=["keys", "filter", "full filter", "plain join"],
)
def test_key_set_matches_python_membership_check(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(side_tables, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = np.random.default_rng(0)
    rows = list(
        enumerate([-(2**63), 2**63 - 1, *rng.integers(-500, 500, 2000).tolist()])
    )
    lookup_keys = [*rng.integers(-600, 600, 300).tolist(), *[7] * 50]
    df = create_small_dataframe(spark, rows, "place int, id bigint")
    key_set = KeySet(
        create_small_dataframe(spark, zip(lookup_keys), "id int"),
        "id",
        len(lookup_keys),
    )
    assert sorted(key_set.matching(df).collect()) == [
        row for row in rows if row[1] in lookup_keys
    ]
    assert sorted(key_set.others(df).collect()) == [
        row for row in rows if row[1] not in lookup_keys
    ]


@pytest.mark.parametrize("n_keys", [0, 10**7])
def test_empty_key_set_matches_no_rows(spark, n_keys):
    key_set = KeySet(spark.range(0), "id", n_keys)
    assert (
        key_set.matching(spark.range(9)).count(),
        key_set.others(spark.range(9)).count(),
    ) == (0, 9)


def test_shuffles_about_one_percent_of_unmatched_rows_at_24x_broadcast_limit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(side_tables, "MAX_BROADCAST_ROWS", 100)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    matched_df = KeySet(spark.range(0, 1_200_000, 500, 2), "id", 2400).matching(
        spark.range(1_200_000)
    )
    with measured_work(spark) as metrics:
        assert matched_df.count() == 2400
    assert metrics[
        "shuffled"
    ] < 3 * 2400 + 0.013 * 1_200_000 and "Python" not in get_physical_plan(matched_df)
