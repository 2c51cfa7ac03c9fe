import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators.mergeable import MergeableRollup
from riskframe.operators.rollup import (
    COUNT,
    MAX,
    MEAN,
    MIN,
    MODE,
    NUNIQUE,
    SIZE,
    SUM,
    VAR,
    Statistic,
    Subset,
    lookback_subset,
    define_features,
    mode_of_codes,
    roll_up,
    row_count_feature,
    segment_subset,
)
from riskframe.operators.shares import compute_category_shares
from tests.comparison import assert_tables_equal
from tests.helpers import create_df, collect_sorted_tuples

REFERENCE_AGGREGATIONS = {
    MIN: lambda values: min(values, default=None),
    MAX: lambda values: max(values, default=None),
    MEAN: lambda values: statistics.fmean(values) if values else None,
    SUM: sum,
    VAR: lambda values: statistics.variance(values) if len(values) > 1 else None,
    COUNT: len,
    NUNIQUE: lambda values: len(set(values)),
    MODE: lambda values: min(
        values, key=lambda value: (-values.count(value), value), default=None
    ),
}

history_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, 3, None]),
        st.sampled_from([-31.0, -30.0, -1.0, 5.0, None]),
        st.sampled_from([-2.5, 0.0, 1.0, 7.0, None]),
    ),
    max_size=25,
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(history_strategy)
def test_statistics_match_python_reference_overall_and_in_lookback_window(spark, rows):
    subsets = {
        Subset(): lambda day: True,
        lookback_subset("d30_", "day", 30): lambda day: day is not None and day >= -30,
    }
    features = define_features(["x"], [SIZE, *REFERENCE_AGGREGATIONS], *subsets)
    result = collect_sorted_tuples(
        roll_up(
            create_df(spark, "key int, day double, x double", *rows), "key", features
        )
    )

    assert [row[0] for row in result] == sorted({key for key, _, _ in rows} - {None})
    for key, *actual in result:
        expected = []
        for predicate in subsets.values():
            values = [
                x for row_key, day, x in rows if row_key == key and predicate(day)
            ]
            non_null_values = [x for x in values if x is not None]
            aggregates = [
                len(values),
                *(
                    agg_fn(non_null_values)
                    for agg_fn in REFERENCE_AGGREGATIONS.values()
                ),
            ]
            expected += aggregates if values else [None] * len(aggregates)
        assert actual == pytest.approx(expected)


def test_infinite_inputs_are_aggregated_and_non_finite_results_become_null(spark):
    df = create_df(spark, "key int, x double", (1, 0.5), (1, math.inf), (1, None))
    result = roll_up(df, "key", define_features(["x"], [MIN, MAX, MEAN, SUM, VAR]))
    assert collect_sorted_tuples(result) == [(1, 0.5, None, None, None, None)]


def test_custom_statistic_works_within_segment(spark):
    spread = Statistic(
        "spread", lambda column: F.max(column) - F.min(column), without_values=0
    )
    rows = [
        (1, "open", 3),
        (1, "open", 10),
        (1, "Open", 99),
        (2, "shut", 1),
        (3, "open", None),
    ]
    features = define_features(
        ["x (eur)"], [spread], segment_subset("open_", "state", "open")
    )
    result = roll_up(
        create_df(spark, "key int, state string, `x (eur)` int", *rows), "key", features
    )
    assert result.columns == ["key", "open_x (eur)_spread"]
    assert collect_sorted_tuples(result) == [(1, 7), (2, None), (3, 0)]


def test_rejects_duplicate_feature_names(spark):
    features = [
        row_count_feature("n"),
        row_count_feature("n", lookback_subset("d1_", "id", 1)),
    ]
    with pytest.raises(ValueError, match="More than one"):
        roll_up(spark.range(1), "id", features)


@pytest.mark.parametrize("n_codes", [4, 1000])
def test_mode_of_codes_breaks_ties_by_smallest_code(spark, n_codes):
    rows = [
        *((1, code) for code in (3, 1, 3, 1, 2)),
        (2, None),
        (3, None),
        (3, None),
        (3, 2),
    ]
    features = define_features(["code"], [mode_of_codes(n_codes)])
    result = roll_up(create_df(spark, "key int, code int", *rows), "key", features)
    assert collect_sorted_tuples(result) == [(1, 1), (2, None), (3, 2)]


def test_category_shares_count_nulls_in_the_denominator(spark):
    df = create_df(
        spark,
        "key int, kind string",
        (1, "a"),
        (1, "A"),
        (1, "a"),
        (1, None),
        (2, None),
    )
    expected = [(1, "kind", "A", 0.25), (1, "kind", "a", 0.5)]
    assert (
        collect_sorted_tuples(compute_category_shares(df, "key", ["kind"])) == expected
    )


MERGEABLE_FEATURES = [
    row_count_feature("n"),
    *define_features(["x"], [COUNT, MIN, MAX, SUM, MEAN, VAR]),
]


def merge_partial_aggregates(df):
    rollup = MergeableRollup(MERGEABLE_FEATURES)
    partial_df = df.groupBy("key", "part").agg(*rollup.from_rows())
    return rollup.finish(
        partial_df.groupBy("key").agg(*rollup.from_states()), keep=["key"]
    )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(history_strategy)
def test_merged_partial_aggregates_match_single_pass_rollup(spark, rows):
    rows = [*rows, (4, 1.0, math.inf), (4, 2.0, 1.0), (4, 2.0, 3.0)]
    df = create_df(spark, "key int, part double, x double", *rows).dropna(subset="key")
    expected_df = roll_up(df, "key", MERGEABLE_FEATURES)
    assert_tables_equal(merge_partial_aggregates(df).toArrow(), expected_df.toArrow())


def test_merged_variance_is_numerically_stable_for_large_values(spark):
    values = [1e9 + step * 0.25 for step in range(40)]
    rows = [(1, index // 7, value) for index, value in enumerate(values)]
    merged = merge_partial_aggregates(
        create_df(spark, "key int, part int, x double", *rows)
    ).first()
    assert merged.x_var == pytest.approx(statistics.variance(values), rel=1e-6)


def test_rejects_non_mergeable_statistics():
    with pytest.raises(ValueError, match="x_nunique"):
        MergeableRollup(define_features(["x"], [NUNIQUE]))
