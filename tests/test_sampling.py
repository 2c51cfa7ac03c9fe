import pytest

from riskframe.operators.sampling import (
    balanced_weights,
    count_by_class,
    oversample,
    positive_weights,
    undersample,
    with_holdout,
)
from riskframe.plans.balancing import oversample_minority, undersample_majority
from riskframe.sources.tables import read_table
from tests.helpers import create_df, to_pandas, collect_sorted_tuples


def labelled(spark, n_zeros: int, n_ones: int):
    return spark.range(n_zeros + n_ones).selectExpr(
        "id", f"int(id >= {n_zeros}) AS label"
    )


def test_class_weights_compensate_for_imbalance():
    assert balanced_weights({0: 8, 1: 2}) == {0: 0.625, 1: 2.5}
    assert positive_weights({0: 8, 1: 2}) == {0: 1, 1: 4}
    assert balanced_weights({1: 3}) == positive_weights({1: 3}) == {1: 1}


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="2 rows"):
        count_by_class(create_df(spark, "label int", (0,), (2,), (None,)), "label")


@pytest.mark.parametrize("n_zeros, n_ones", [(2_000, 170), (3, 40)])
def test_resampling_is_exact_for_either_minority_class_and_ignores_row_order(
    spark, n_zeros, n_ones
):
    df = labelled(spark, n_zeros, n_ones)
    for resample, class_size in [
        (undersample, min(n_zeros, n_ones)),
        (oversample, max(n_zeros, n_ones)),
    ]:
        balanced_df = resample(df, "id", "label")
        assert count_by_class(balanced_df, "label") == {0: class_size, 1: class_size}
        assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(
            resample(df.repartition(3), "id", "label")
        )


def test_undersampling_covers_id_range_and_varies_with_seed(spark):
    df = labelled(spark, 2_000, 400)
    first_sample, second_sample = (
        to_pandas(undersample(df, "id", "label", seed)).query("label == 0")["id"]
        for seed in (0, 1)
    )
    assert first_sample.mean() == pytest.approx(1_000, abs=100)
    assert len(set(first_sample) & set(second_sample)) == pytest.approx(80, abs=30)


@pytest.mark.parametrize("n_zeros, n_ones", [(4, 4), (5, 0)])
def test_balanced_or_single_class_input_is_not_resampled(spark, n_zeros, n_ones):
    df = labelled(spark, n_zeros, n_ones)
    assert collect_sorted_tuples(
        undersample(df, "id", "label")
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(oversample(df, "id", "label")) == [
        (*row, 1) for row in collect_sorted_tuples(df)
    ]


def test_balancing_jobs_preserve_application_values(spark, odd_dir):
    train_df = read_table(spark, odd_dir, "application_train")
    counts = count_by_class(train_df, "target")
    undersampled_df = undersample_majority(spark, odd_dir)
    assert (
        undersampled_df.count() == 2 * counts[1]
        and undersampled_df.exceptAll(train_df).isEmpty()
    )

    oversampled_df = oversample_minority(spark, odd_dir)
    assert collect_sorted_tuples(
        oversampled_df.drop("copy_number").distinct()
    ) == collect_sorted_tuples(train_df)
    copy_numbers = to_pandas(oversampled_df.where("target = 1")).groupby("sk_id_curr")[
        "copy_number"
    ]
    assert (copy_numbers.max() == copy_numbers.nunique()).all()
    assert set(copy_numbers.size()) <= {
        counts[0] // counts[1],
        counts[0] // counts[1] + 1,
    }


@pytest.mark.parametrize(
    "n_rows, n_training", [(0, 0), (1, 0), (5, 4), (9, 7), (35, 28)]
)
def test_holdout_is_last_20_percent_ordered_by_key(spark, n_rows, n_training):
    ids_df = spark.range(n_rows).selectExpr("id * id * id - 50 AS id").repartition(3)
    holdout_flags = [
        is_holdout
        for _, is_holdout in collect_sorted_tuples(with_holdout(ids_df, "id"))
    ]
    assert holdout_flags == [False] * n_training + [True] * (n_rows - n_training)
