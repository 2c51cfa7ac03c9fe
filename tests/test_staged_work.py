"""Tests that staged jobs keep the cluster utilized and avoid unnecessary computation."""

from threading import Event

import pytest

from riskframe.features import previous_profile
from riskframe.models.learners import Boosted, Learner
from riskframe.models.score_tables import ScoreTable
from riskframe.models.scorer import Scorer
from riskframe.models.source_model import SourceFeatures
from riskframe.operators.rollup import define_features, mode_of_codes, roll_up
from riskframe.plans import staged
from riskframe.sources.tables import union_applications
from tests.helpers import create_input_df, create_df, collect_sorted_tuples

STUMP = Boosted(trees=1, max_depth=1, min_leaf_rows=1)
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture(scope="module")
def forms_dir(spark, tmp_path_factory) -> str:
    """Write 40 training and 2 test applications to Parquet and return the directory.

    The 10 training applicants with the lowest ``ext_source_2`` are labeled as defaults.
    """
    data_dir = tmp_path_factory.mktemp("forms")
    train_rows = [
        {"sk_id_curr": n, "target": int(n < 10), "ext_source_2": n / 40}
        for n in range(40)
    ]
    test_rows = [
        {"sk_id_curr": 40, "ext_source_2": 0.1},
        {"sk_id_curr": 41, "ext_source_2": 0.9},
    ]
    for name, rows in {
        "application_train": train_rows,
        "application_test": test_rows,
    }.items():
        create_input_df(spark, name, *rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def patch_sources_with_rating_feature(monkeypatch, on_build) -> None:
    """Patch every source to use only ``ext_source_2``, passing the built features to ``on_build``."""

    def fake_build(source, tables):
        features_df = union_applications(tables).select(
            "sk_id_curr", "target", "ext_source_2"
        )
        on_build(features := SourceFeatures(source, [], features_df))
        return features

    monkeypatch.setattr(SourceFeatures, "build", fake_build)


def test_stages_train_and_save_in_order_while_prefetching_next_stage_features(
    spark, forms_dir, tmp_path, monkeypatch
):
    stage_names = list(staged.STAGES)
    build_events = {name: Event() for name in staged.STAGES}
    saved_columns = []
    patch_sources_with_rating_feature(
        monkeypatch, lambda features: build_events[features.source.score_column].set()
    )

    class BlockingLearner(Learner):
        def fit(self, training):
            remaining_stages = stage_names[len(saved_columns) + 1 :]
            assert all(build_events[name].wait(20) for name in remaining_stages[:1])
            assert not any(build_events[name].is_set() for name in remaining_stages[1:])
            scores_df = ScoreTable(spark, f"{tmp_path}/stage_scores_test").read()
            saved_columns.append([] if scores_df is None else scores_df.columns[1:])
            return STUMP.fit(training)

    submission_df = staged.staged_submission(
        spark, forms_dir, str(tmp_path), BlockingLearner(), STUMP
    )
    assert saved_columns == [stage_names[:n] for n in range(5)]
    assert collect_sorted_tuples(submission_df.drop("score")) == [(40, 1), (41, 0)]


def test_stages_set_codegen_limit_without_modifying_caller_session(
    spark, forms_dir, tmp_path, monkeypatch
):
    caller_session = spark.newSession()
    built_features = []
    caller_session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    caller_session.conf.unset("spark.sql.session.timeZone")
    caller_session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = caller_session.conf.getAll
    patch_sources_with_rating_feature(monkeypatch, built_features.append)
    scores_df = staged.refresh_scores(
        caller_session, forms_dir, str(tmp_path), ["card"], STUMP
    )
    assert built_features[0].rows.sparkSession.conf.getAll == original_conf | {
        HUGE_METHOD_LIMIT_KEY: "8000"
    }
    assert (
        scores_df.sparkSession is caller_session
        and caller_session.conf.getAll == original_conf
    )


def test_previous_application_categorical_columns_are_excluded_from_fill_windows(spark):
    tables = {
        "application_train": create_input_df(
            spark, "application_train", {"sk_id_curr": 1}
        ),
        "previous_application": create_input_df(
            spark, "previous_application", {"sk_id_prev": 1, "sk_id_curr": 1}
        ),
    }
    profile_df = previous_profile.profile_previous(
        tables, previous_profile.fit_previous_codes(tables)
    )

    def get_window_columns(node) -> set[str]:
        node_columns = node.schema().fieldNames() if node.nodeName() == "Window" else []
        children = node.children()
        return set(node_columns).union(
            *(get_window_columns(children.apply(n)) for n in range(children.size()))
        )

    window_columns = get_window_columns(
        profile_df._jdf.queryExecution().optimizedPlan()
    )
    assert window_columns and window_columns.isdisjoint(
        previous_profile.CATEGORICAL_COLUMNS
    )


def test_mode_of_codes_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, "k int, c int", (1, 2), (1, 1), (2, None), (3, None), (3, None), (3, 2)
    )
    modes_df = roll_up(df, "k", define_features(["c"], [mode_of_codes(3)]))
    assert collect_sorted_tuples(modes_df) == [(1, 1), (2, None), (3, 2)]


def test_refresh_scores_only_saved_applicants(spark, forms_dir, tmp_path, monkeypatch):
    built_features = []
    scored_row_counts = []
    original_score = Scorer.score
    patch_sources_with_rating_feature(monkeypatch, built_features.append)

    def spy_score(self, df):
        scored_row_counts.append(df.count())
        return original_score(self, df)

    monkeypatch.setattr(Scorer, "score", spy_score)
    saved_df = staged.refresh_scores(spark, forms_dir, str(tmp_path), ["card"], STUMP)
    assert scored_row_counts == [2]
    assert (
        collect_sorted_tuples(saved_df)
        == collect_sorted_tuples(built_features[0].fit_and_score(STUMP).drop("target"))[
            40:
        ]
    )
