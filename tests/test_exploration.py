"""Tests for correlations, normal Q-Q quantiles and rule-based rollups, compared with pandas."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from riskframe.features.orders import rollup_any_columns
from riskframe.operators.correlations import compute_correlations
from riskframe.operators.rollup import MAX, SUM
from riskframe.operators.rule_rollup import RollupLevel, roll_up_by_rule
from riskframe.plans.exploration import normal_quantiles
from tests.helpers import (
    create_df,
    read_applications,
    count_shuffled_rows,
    to_pandas,
    collect_sorted_tuples,
)


def test_correlations_handle_large_offsets_constants_and_empty_input(spark):
    df = spark.range(1_000).selectExpr(
        "1e12 + id AS a",
        "IF(id < 900, -3 * id, NULL) AS b",
        "IF(id < 900, 0.1D, id) AS c",
    )
    actual = {
        row[:2]: row[2:] for row in compute_correlations(df, df.columns).collect()
    }
    assert actual["a", "b"] == (900, pytest.approx(-1, abs=1e-6)) and actual[
        "b", "c"
    ] == (900, None)
    assert collect_sorted_tuples(compute_correlations(df.limit(0), ["b", "a"])) == [
        ("a", "b", 0, None)
    ]


def test_normal_quantiles_returns_exact_sample_and_theoretical_quantiles(
    spark, odd_dir
):
    actual = to_pandas(normal_quantiles(spark, odd_dir), "column_name", "percent")
    applications = read_applications(odd_dir)
    probabilities = np.arange(1, 100) / 100
    assert len(actual) == 21 * 99
    for name, group in actual.groupby("column_name"):
        assert np.allclose(
            group["sample_quantile"], applications[name].quantile(probabilities)
        )
        assert np.allclose(
            group["normal_quantile"], list(map(NormalDist().inv_cdf, probabilities))
        )


def test_rule_rollup_matches_pandas_get_dummies_and_groupby(
    spark, odd_dir, odd_dir_with_nans
):
    def roll_up_with_pandas(
        pdf: pd.DataFrame, key: str, overrides: dict
    ) -> pd.DataFrame:
        inputs = pdf.filter(regex="(?<!key)$").select_dtypes(["number", "object"])
        encoded = pd.get_dummies(inputs, prefix_sep="_\0", dtype=float)
        summary = encoded.groupby(pdf[key]).agg(
            {name: overrides.get(name, ["mean"]) for name in encoded}
        )
        return summary.set_axis(map("_".join, summary.columns), axis="columns")

    line_items, orders = (
        pd.read_parquet(f"{odd_dir}/{name}.parquet") for name in ("lineitem", "orders")
    )
    per_order = roll_up_with_pandas(
        line_items, "l_orderkey", {"l_quantity": ["min", "max", "sum"]}
    )
    stacked = roll_up_with_pandas(
        orders.join(per_order, "o_orderkey"), "o_custkey", {"o_totalprice": ["sum"]}
    ).stack()
    expected = {
        (key, name.replace("\0", "")): value
        for (key, name), value in stacked.items()
        if value or "\0" not in name
    }
    actual = to_pandas(
        rollup_any_columns(spark, odd_dir_with_nans), "o_custkey", "feature"
    )["value"]
    assert len(actual) == len(expected) and actual.to_dict() == pytest.approx(expected)


def test_rule_rollup_shuffles_no_extra_rows_for_more_numeric_columns(spark):
    orders = spark.range(0, 200, 1, 2).selectExpr("id", "id % 10 AS customer")

    def measure_shuffle(n_numeric_columns: int) -> int:
        numeric_exprs = (f"id * {n} AS x{n}" for n in range(n_numeric_columns))
        line_items = spark.range(0, 800, 1, 2).selectExpr(
            "id % 200 AS parent", "'a' AS kind", *numeric_exprs
        )
        levels = RollupLevel(line_items, "parent"), RollupLevel(
            orders, "customer", "id"
        )
        return count_shuffled_rows(roll_up_by_rule(*levels))

    assert measure_shuffle(8) == measure_shuffle(1) > 0


def test_rule_rollup_handles_levels_without_strings_numerics_or_child_rows(spark):
    line_items = create_df(
        spark, "parent int, value string", (1, "a"), (1, None), (2, None), (9, "b")
    )
    orders = create_df(
        spark, "id int, owner int, key double", (1, 7, 2), (2, 7, np.nan), (3, 7, 4)
    )
    owners = create_df(spark, "id int, region int", (7, 0), (8, 0))
    features = roll_up_by_rule(
        RollupLevel(line_items, "parent"),
        RollupLevel(orders, "owner", "id", overrides={"key": [SUM]}),
        RollupLevel(owners, "region", "id", overrides={"key_sum": [MAX]}),
    )
    assert collect_sorted_tuples(features) == [
        (0, "key_sum_max", 6),
        (0, "value_a_mean_mean_mean", 0.25),
    ]


def test_rule_rollup_last_level_shuffles_no_extra_rows_at_low_cardinality(spark):
    def measure_shuffle(n_categories: int) -> int:
        orders = spark.range(0, 200, 1, 2).selectExpr(
            "id % 10 AS owner", f"string(id % {n_categories})"
        )
        return count_shuffled_rows(roll_up_by_rule(RollupLevel(orders, "owner")))

    assert measure_shuffle(7) == measure_shuffle(1) > 0


@pytest.mark.parametrize("n_more", [0, 100])
def test_rule_rollup_handles_edge_cases_at_low_and_high_cardinality(spark, n_more):
    # The invalid UTF-8 value is synthetic test data.
    rows = [
        (1, b"a"),
        (1, b"a"),
        (1, b"A "),
        (1, None),
        (2, b""),
        (2, b"\xff"),
        (4, None),
    ]
    rows += [(None, b"no key"), (9, b"unknown order"), (5, b"no owner")]
    rows += [(6, b"%d" % n) for n in range(n_more)]
    line_items = create_df(spark, "parent int, kind binary", *rows).selectExpr(
        "parent", "string(kind) kind"
    )
    order_rows = [
        (1, 7, "x"),
        (1, 7, "x"),
        (2, 7, None),
        (None, 7, "y"),
        (3, 8, None),
        (4, 8, None),
    ]
    orders = create_df(
        spark,
        "id int, owner int, kind string",
        *order_rows,
        (5, None, "z"),
        (6, 9, None),
    )

    def collect_shares(line_items, orders) -> dict:
        features = roll_up_by_rule(
            RollupLevel(line_items, "parent"), RollupLevel(orders, "owner", "id")
        )
        feature_rows = features.selectExpr(
            "owner", "binary(feature)", "value"
        ).collect()
        return {(owner, bytes(name)): value for owner, name, value in feature_rows}

    assert collect_shares(line_items, orders) == {
        (7, b"kind_a_mean_mean"): 1 / 3,
        **{(7, b"kind_%s_mean_mean" % value): 1 / 6 for value in (b"A ", b"", b"\xff")},
        (7, b"kind_x_mean"): 0.5,
        (7, b"kind_y_mean"): 0.25,
        **{(9, b"kind_%d_mean_mean" % n): 1 / n_more for n in range(n_more)},
    }
    assert (
        collect_shares(line_items, orders.limit(0))
        == collect_shares(line_items.limit(0), orders.limit(0))
        == {}
    )
