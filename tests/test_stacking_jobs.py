"""Tests for out-of-fold and file-based stacking, hyperparameter tuning, and submission grading."""

from dataclasses import replace

import pandas as pd
import pytest

from riskframe.models import catalog
from riskframe.models.source_model import SourceModel
from riskframe.operators.auc import auc_by_group
from riskframe.plans import tuning
from riskframe.plans.grading import evaluate_submissions, grade_files
from riskframe.sources.tables import TableCatalog
from tests.helpers import (
    create_df,
    pairwise_auc,
    read_applications,
    to_pandas,
    collect_sorted_tuples,
)


def test_best_hyperparameters_reproduce_reported_holdout_auc(
    spark, large_dir, tmp_path
):
    trials_df = tuning.tune_source_models(
        spark, large_dir, str(tmp_path), sources=[catalog.INSTALLMENT]
    )
    trials_pdf = to_pandas(trials_df, "max_depth", "n_trees")
    assert len(trials_pdf) == 40 and trials_pdf["depth_used"][:, 20].tolist() == [3, 6]
    assert trials_pdf.groupby("max_depth")["n_splits"].is_monotonic_increasing.all()
    (best_auc,) = trials_pdf["holdout_auc"][trials_pdf["is_best"]]
    assert best_auc == trials_pdf["holdout_auc"].max() >= 0.64

    tables = TableCatalog(spark, large_dir)
    last_train_id = read_applications(large_dir).index[7_999]
    train_df = tables["application_train"]
    train_tables = {
        **tables,
        "application_train": train_df.where(train_df.sk_id_curr <= last_train_id),
    }
    model = SourceModel.fit(
        catalog.INSTALLMENT,
        train_tables,
        tuning.load_tuned_learners(str(tmp_path))["installment"],
    )
    scores_pdf = to_pandas(
        model.score(tables, train_df.where(train_df.sk_id_curr > last_train_id))
    )
    assert pairwise_auc(scores_pdf["target"], scores_pdf["score"]) == pytest.approx(
        best_auc, abs=1e-6
    )


def test_tuning_groups_trials_by_single_integer_key(spark, medium_dir, monkeypatch):
    group_key_types = []

    def spy_auc_by_group(df, by, score, label):
        group_key_types.extend(dtype for _, dtype in df.select(by).dtypes)
        return auc_by_group(df, by, score, label)

    def create_source(name: str, feature_expr: str) -> catalog.Source:
        columns = "sk_id_curr", "target", f"double({feature_expr}) AS x"
        return replace(
            catalog.CARD,
            name=name,
            recipe=lambda _, applications_df: applications_df.selectExpr(*columns),
        )

    monkeypatch.setattr(tuning, "auc_by_group", spy_auc_by_group)
    last_train_id = read_applications(medium_dir).index[799]
    inverted_holdout_source = create_source(
        "turning", f"IF(sk_id_curr <= {last_train_id}, target, 1 - target)"
    )
    trials_df = tuning.tune_source_models(
        spark,
        medium_dir,
        depths=(1, 2),
        trees=2,
        sources=[inverted_holdout_source, create_source("blank", "0")],
    )
    assert group_key_types == ["int"]
    assert collect_sorted_tuples(trials_df.drop("n_splits", "depth_used")) == [
        (name, depth, n_trees, *auc, depth == n_trees == 1)
        for name, auc in {"blank": (0.5, 0.5), "turning": (1, 0)}.items()
        for depth in (1, 2)
        for n_trees in (1, 2)
    ]


def test_invalid_submissions_do_not_block_grading_of_valid_submission(spark, tmp_path):
    # The submissions and their validation errors are synthetic.
    submissions = {
        "sound": "4,0.5\n3,0.5\n2,1\n1,0\n",
        "empty": "",
        "broken": "1,lots\n1,\n2,1.5\n9,0.5\n9,NaN\nx,0.1\n3\n",
    }
    for name, csv_body in submissions.items():
        (tmp_path / name).write_text(f"sk_id_curr,target\n{csv_body}")
    rows = (1, 0, True), (2, 1, True), (3, 0, False), (4, 1, False)
    labels_df = create_df(
        spark, "sk_id_curr bigint, target int, is_public boolean", *rows
    )
    assert collect_sorted_tuples(
        evaluate_submissions(
            labels_df, {name: str(tmp_path / name) for name in submissions}
        )
    ) == [
        ("broken", 7, 1, 2, 2, 5, False, None, None),
        ("empty", 0, 4, 0, 0, 0, False, None, None),
        ("sound", 4, 0, 0, 0, 0, True, 1.0, 0.5),
    ]
    labels_df.write.parquet(str(tmp_path / "labels"))
    graded_df = grade_files(
        spark, str(tmp_path / "labels"), [str(tmp_path / "sound")], 0.5
    )
    assert collect_sorted_tuples(graded_df.select("public_auc", "private_auc")) == [
        (0.5, 1.0)
    ]
