import json

import pytest

from riskframe.cli import main
from riskframe.models.learners import Boosted
from riskframe.sources.tables import SCHEMA_CONF_KEY, MissingColumnsError
from tests.helpers import pairwise_auc, to_pandas


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "holdout_split",
            "--data-dir",
            small_dir,
            "--share",
            "0.3",
            "--save-to",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).where("is_holdout").count() == 30


def test_boosting_options_control_model_size(spark, medium_dir, tmp_path):
    output_path = str(tmp_path / "result")
    size_args = ["--trees", "1", "--max-leaves", "2"]
    main(
        [
            "delinquency_scores",
            "--data-dir",
            medium_dir,
            *size_args,
            "--save-to",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).select("score").distinct().count() == 2


def test_scores_with_model_saved_by_previous_command(spark, small_dir, tmp_path):
    dir_args = ["--data-dir", small_dir, "--model-dir", str(tmp_path / "model")]
    main(["save_source_model", *dir_args, "--source", "pos"])
    main(["score_with_saved_model", *dir_args, "--save-to", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert (
        result.columns == ["sk_id_curr", "score", "decision"] and result.count() == 20
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["refresh_scores", "--data-dir", "tables", "--sources", "main"])
    assert "--table-dir" in capsys.readouterr().err


def test_uses_declared_columns_as_features_and_reports_missing_columns(
    spark, tmp_path, request
):
    applications = spark.range(400).selectExpr(
        "id AS sk_id_curr",
        "int(id % 2) AS target",
        "string(id % 2) AS hint",
        "double(NULL) AS gap",
    )
    for name in ("application_train", "application_test"):
        applications.write.parquet(str(tmp_path / f"{name}.parquet"))
        request.addfinalizer(
            lambda name=name: spark.conf.unset(SCHEMA_CONF_KEY.format(table=name))
        )

    def run_job(columns: str) -> None:
        ddl = f"sk_id_curr bigint, {columns}"
        schemas = json.dumps(
            {"application_train": f"{ddl}, target int", "application_test": ddl}
        )
        options = [
            "--schemas",
            schemas,
            "--null-limit",
            "50%",
            "--save-to",
            str(tmp_path / "out"),
        ]
        main(["score_own_forms", "--data-dir", str(tmp_path), "--trees", "1", *options])

    run_job("hint string, gap double")
    scores = to_pandas(spark.read.parquet(str(tmp_path / "out")))
    assert pairwise_auc(scores["target"], scores["score"]) == 1
    assert (scores["n_features"][0], list(scores["dropped"][0])) == (1, ["gap"])
    with pytest.raises(MissingColumnsError, match="shoe_size"):
        run_job("hint string, shoe_size double")
