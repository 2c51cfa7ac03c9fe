from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import quantiles
from riskframe.operators.distributions import (
    compute_box_plot_stats,
    compute_histograms,
    compute_moments,
    compute_qq_points,
)
from riskframe.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    find_nth_smallest,
)
from tests.helpers import create_df, from_pandas, to_pandas, collect_sorted_tuples

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.777, 1]


def generate_sample_distributions(n_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(2)
    skewed = rng.lognormal(0, 5, n_rows)
    return pd.DataFrame(
        {
            "empty": np.nan,
            "skewed": skewed,
            "heavy_tie": np.where(rng.random(n_rows) < 0.4, 1.0, skewed),
            "sorted": np.arange(n_rows),
            "constant": 0.1,
            "flag": rng.integers(0, 2, n_rows),
            "sparse": np.where(rng.random(n_rows) < 0.999, np.nan, -skewed),
        }
    )


def assert_exact_quantiles(spark, pdf: pd.DataFrame) -> None:
    actual = exact_quantiles(from_pandas(spark, pdf), list(pdf), PROBABILITIES)
    assert list(actual) == list(pdf.drop(columns="empty"))
    for name, distribution in actual.items():
        values = pdf[name].dropna()
        assert distribution.n == len(values)
        assert (distribution.minimum, distribution.maximum) == (
            values.min(),
            values.max(),
        )
        expected = np.quantile(values, PROBABILITIES)
        assert distribution.quantiles == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("n_rows", [3_000, quantiles.MAX_SORTED_VALUES + 10_000])
def test_exact_quantiles_match_numpy(spark, n_rows):
    assert_exact_quantiles(spark, generate_sample_distributions(n_rows))


def test_exact_quantiles_match_numpy_after_multiple_refinement_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 50)
    monkeypatch.setattr(quantiles, "MAX_CUTS_PER_COLUMN", 7)
    assert_exact_quantiles(spark, generate_sample_distributions(6_000))


def test_exact_quantiles_do_not_unpivot_large_tables(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles, "to_cells", lambda *_, **__: pytest.fail("Cells were made.")
    )
    pdf = generate_sample_distributions(quantiles.MAX_SORTED_VALUES + 1)
    non_finite_df = create_df(
        spark, "x double", (np.inf,), (-np.inf,), (np.nan,), (None,)
    )
    df = from_pandas(spark, pdf).union(non_finite_df.select(["x"] * pdf.shape[1]))
    actual = exact_quantiles(df, list(pdf), [0.5])
    assert actual == {
        name: quantiles.Distribution(
            values.count(), values.min(), values.max(), [pytest.approx(median)]
        )
        for name, values in pdf.items()
        if not np.isnan(median := values.dropna().median())
    }


def test_non_finite_values_are_skipped(spark):
    df = create_df(
        spark, "x double", (1,), (2,), (3,), (4,), (None,), (np.inf,), (np.nan,)
    )
    assert exact_quantiles(df, ["x"], [0.5])["x"].quantiles == [2.5]


def test_nth_smallest_is_exact_for_ids_beyond_double_precision(spark):
    first_id = 2**62
    n_rows = quantiles.MAX_SORTED_VALUES * 2
    assert (
        find_nth_smallest(
            spark.range(first_id, first_id + n_rows), "id", 77_778, n_rows
        )
        == first_id + 77_777
    )


def test_approximate_quantiles_are_within_rank_error_tolerance(spark):
    pdf = generate_sample_distributions(200_000)
    actual = approximate_quantiles(
        from_pandas(spark, pdf), list(pdf), [0.25, 0.5]
    ).collect()
    assert actual[0] == ("empty", 0, None)
    for name, n, estimates in actual[1:]:
        values = pdf[name].dropna()
        assert n == len(values)
        for p, estimate in zip([0.25, 0.5], estimates):
            assert (values < estimate).sum() <= (p + 0.001) * n + 1
            assert (values > estimate).sum() <= (1.001 - p) * n + 1


@pytest.fixture(scope="module")
def degenerate(spark):
    rows = [(None, 0.1, value) for value in (1, 2, 3, 4, 100)]
    return create_df(
        spark, "empty double, constant double, x double", *rows
    ).repartition(4)


def test_moments_of_empty_and_constant_columns(degenerate):
    assert collect_sorted_tuples(
        compute_moments(degenerate, ["empty", "constant"])
    ) == [
        ("constant", 5, 0.1, 0.1, 0.1, 0.0, None),
        ("empty", 0, None, None, None, None, None),
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_box_plot_counts_outliers_strictly_outside_fences(degenerate, exact):
    assert collect_sorted_tuples(
        compute_box_plot_stats(degenerate, degenerate.columns, exact)
    ) == [
        ("constant", 5, 0.1, 0.1, 0.1, 0.1, 0.1, 0, 0),
        ("empty", 0, None, None, None, None, None, 0, 0),
        ("x", 5, 2, 3, 4, -1, 7, 0, 1),
    ]


def test_histograms_keep_empty_bins_and_include_maximum_in_last_bin(degenerate):
    bins = to_pandas(
        compute_histograms(degenerate, degenerate.columns, n_bins=3),
        "column_name",
        "bin",
    )
    assert bins["n"].to_dict() == {("x", 0): 4, ("x", 1): 0, ("x", 2): 1}
    assert (bins["density"] * bins["width"]).sum() == pytest.approx(1)


def test_qq_points_pair_sample_quantiles_with_normal_quantiles(degenerate):
    points = to_pandas(compute_qq_points(degenerate, ["empty", "x"]), "percent")
    probabilities = np.arange(1, 100) / 100
    assert set(points["column_name"]) == {"x"}
    assert np.allclose(
        points["sample_quantile"], np.quantile([1, 2, 3, 4, 100], probabilities)
    )
    assert np.allclose(points["normal_quantile"].map(NormalDist().cdf), probabilities)
    assert points["normal_quantile"][50] == 0
