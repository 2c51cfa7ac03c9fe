import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from riskframe.operators import ranges
from riskframe.operators.ordered import (
    forward_fill,
    get_latest_per_key,
    top_k,
    with_row_number,
)
from riskframe.operators.ranges import RANGE_COL, Ranges
from tests.helpers import create_df, from_pandas, to_pandas, collect_sorted_tuples

N_ROWS = 6_000


@pytest.fixture(scope="module")
def history() -> pd.DataFrame:
    """Return skewed data: one hot key, mostly tied days, and long runs of nulls in ``rare``."""
    rng = np.random.default_rng(1)

    def with_nulls(values, null_fraction):
        return pd.Series(values).mask(rng.random(N_ROWS) < null_fraction)

    return pd.DataFrame(
        {
            "id": rng.permutation(N_ROWS),
            "key": with_nulls(rng.integers(-300, 300, N_ROWS).clip(0), 0.2),
            "day": with_nulls(rng.integers(-3, 0, N_ROWS), 0.3),
            "rare": with_nulls(rng.random(N_ROWS), 0.999),
            "text": with_nulls(rng.choice(["", "a", "é"], N_ROWS), 0.7),
        }
    )


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 300)


@pytest.mark.parametrize("by", [["key"], []], ids=["by key", "whole table"])
def test_forward_fill_matches_pandas_across_ranges(spark, history, many_ranges, by):
    columns = ["day", "rare", "text"]
    sorted_history = history.sort_values(["day", "id"]).set_index("id")
    expected = (sorted_history.groupby(by, dropna=False) if by else sorted_history)[
        columns
    ].ffill()
    filled = to_pandas(
        forward_fill(from_pandas(spark, history), columns, ["day", "id"], by), "id"
    )
    pd.testing.assert_frame_equal(
        filled[columns].fillna(-9), expected.sort_index().fillna(-9)
    )


def test_forward_fill_does_not_cross_key_boundaries(spark):
    df = create_df(
        spark,
        "id int, key int, x int",
        (1, 1, 7),
        (2, 1, None),
        (3, 2, None),
        (4, 2, 9),
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(forward_fill(df, ["x"], ["id"], ["key"]))
    ] == [7, 7, None, 9]
    assert [
        row[2] for row in collect_sorted_tuples(forward_fill(df, ["x"], ["id"]))
    ] == [7, 7, 7, 9]


def test_ranges_split_a_hot_key_evenly(spark, history, many_ranges):
    df = from_pandas(spark, history)
    partitioner = Ranges.of(df, ["key", "day", "id"])
    sizes = [n for _, n in partitioner.assign(df).groupBy(RANGE_COL).count().collect()]
    assert len(sizes) == partitioner.count >= 20
    assert max(sizes) < 2 * N_ROWS / partitioner.count


def test_row_numbers_are_consecutive_and_ordered_across_partitions(
    spark, history, many_ranges
):
    numbered = to_pandas(
        with_row_number(from_pandas(spark, history), ["key", "day", "id"])
    )
    assert numbered["position"].tolist() == list(range(1, N_ROWS + 1))
    assert (
        numbered["id"].tolist()
        == history.sort_values(["key", "day", "id"])["id"].tolist()
    )


def test_ordered_operators_handle_empty_input(spark):
    empty_df = create_df(spark, "id int, x int")
    assert (
        forward_fill(empty_df, ["x"], ["id"]).count()
        == with_row_number(empty_df, ["id"]).count()
        == 0
    )


def test_latest_per_key_preserves_null_values_and_treats_null_days_as_oldest(spark):
    rows = [(1, -5, 1, "a"), (1, -5, 2, None), (1, None, 3, "c")]
    rows += [(2, None, 4, "d"), (2, None, 5, "e")]
    df = create_df(spark, "key int, day int, id int, text string", *rows)
    latest = get_latest_per_key(df, ["key"], ["day", "id"])
    assert collect_sorted_tuples(latest) == [(1, -5, 2, None), (2, None, 5, "e")]


def test_top_k_ranks_within_groups_or_overall(spark):
    df = create_df(spark, "kind string, x int", ("a", 1), ("a", 5), ("a", 3), ("b", 4))
    assert collect_sorted_tuples(top_k(df, 2, [desc("x")])) == [
        ("a", 5, 1),
        ("b", 4, 2),
    ]
    per_kind = top_k(df, 2, [desc("x")], by=["kind"])
    assert collect_sorted_tuples(per_kind) == [("a", 3, 2), ("a", 5, 1), ("b", 4, 1)]
