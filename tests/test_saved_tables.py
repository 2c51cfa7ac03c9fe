from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from riskframe.models.score_tables import (
    MissingScoresError,
    ScoreTable,
    merge_submissions,
    validate_no_null_scores,
    write_submission,
)
from riskframe.plans.preparation import drop_sparse_columns
from riskframe.preprocessing import NullLimit
from riskframe.sources import clustered
from riskframe.sources.clustered import compute_covering_ranges, rows_for_keys
from riskframe.sources.saved_tables import SnapshotTable, UpsertTable
from riskframe.sources.tables import MissingColumnsError, read_table
from riskframe.sources.workspace import (
    LOCAL_WORK_DIR_ENV_VAR,
    resolve_output_path,
    get_shared_folder,
)
from tests.helpers import create_df, collect_sorted_tuples


def test_failed_or_uncommitted_save_keeps_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert table.read() is None
    table.save(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.save(spark.range(5).filter(isnull(assert_true(col("id") < 4, "stopped"))))
    # Simulate partial output from a save that was killed before writing its commit marker.
    uncommitted_dir = tmp_path / "table/00000002-full-save-abc"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut short")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.save(table.read().filter("id = 1"))
    assert collect_sorted_tuples(table.read()) == [(1,)]


def test_upsert_replaces_by_key_and_is_idempotent_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_layers=2)
    expected = {}
    assert table.read() is None
    for day, updates in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "z"}]
    ):
        assert table.upsert(
            create_df(spark, "key int, text string", *updates.items()), f"day-{day}"
        )
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert dict(table.changed_by(f"day-{day}").collect()) == updates
        assert not table.upsert(
            create_df(spark, "key int, text string", (1, "again")), f"day-{day}"
        )
    assert collect_sorted_tuples(
        table.read(matching=create_df(spark, "key int", (1,), (7,)))
    ) == [(1, "z")]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1), "earlier-run")
    table = UpsertTable(spark, str(tmp_path), ["id"], max_layers=2)
    for day in range(2, 8):
        table.upsert(spark.range(day, day + 1), f"day-{day}")
    remaining_versions = [
        (version.number, version.full) for version in table.versions()
    ]
    assert remaining_versions == [(1, True), (5, True), (6, False), (7, True)]
    assert table.read().count() == 7


def test_replaying_delivery_after_compaction_is_noop(spark, tmp_path):
    def create_batch(value):
        return create_df(spark, "key int, value int", (1, value))

    table = UpsertTable(spark, str(tmp_path), ["key"], max_layers=2, retention=1)
    for day in range(6):
        table.upsert(create_batch(day), f"day-{day}")
    assert [version.delivery for version in table.versions()] == ["day-4", "day-5"]
    reopened_table = UpsertTable(spark, str(tmp_path), ["key"])
    assert not reopened_table.upsert(
        create_batch(0), "day-0"
    ) and collect_sorted_tuples(reopened_table.read()) == [(1, 5)]


@pytest.mark.parametrize(
    "retention, kept", [(None, [1, 2, 3, 4]), (2, [1, 3, 4]), (1, [1, 4])]
)
def test_retention_limits_snapshots_kept_per_run(spark, tmp_path, retention, kept):
    SnapshotTable(spark, str(tmp_path)).save(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), retention)
    for _ in range(3):
        table.save(table.read())
    assert [version.number for version in table.versions()] == kept
    assert [version.number for version in table.superseded()] == (
        [1] if retention else []
    )


def test_key_ranges_cover_all_keys_and_exclude_largest_gaps():
    assert compute_covering_ranges([1, 2, 5_000, 90_000, 90_001], most=2) == [
        (1, 5_000),
        (90_000, 90_001),
    ]
    assert compute_covering_ranges([]) == []


@pytest.mark.parametrize("most_listed", [10, 1_000])
def test_key_lookup_returns_same_rows_above_and_below_key_limit(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(clustered, "MAX_LISTED_KEYS", most_listed)
    table = SnapshotTable(spark, str(tmp_path))
    table.save(spark.range(-500_000, 500_000, 100), cluster_by="id")
    keys_df = spark.range(-500_000, 500_000, 2_500)
    assert collect_sorted_tuples(
        rows_for_keys(table.read(), keys_df, "id")
    ) == collect_sorted_tuples(keys_df)


def test_missing_column_error_includes_column_name(spark, small_dir, tmp_path):
    card_df = read_table(spark, small_dir, "credit_card_balance").drop("amt_balance")
    card_df.write.parquet(str(tmp_path / "credit_card_balance.parquet"))
    with pytest.raises(MissingColumnsError, match="amt_balance"):
        read_table(spark, str(tmp_path), "credit_card_balance")


def test_upsert_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery"):
        UpsertTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1), "../other")


def test_score_table_upsert_preserves_initial_keys_and_other_columns(spark, tmp_path):
    def create_scores(score_col, *rows):
        return create_df(spark, f"sk_id_curr bigint, {score_col} double", *rows)

    table = ScoreTable(spark, str(tmp_path))
    keys_df = create_df(spark, "sk_id_curr bigint", (1,), (2,))
    table.upsert(create_scores("a", (1, 0.1), (2, 0.2), (3, 0.3)), keys_df)
    table.upsert(create_scores("b", (1, 0.5)), keys_df.limit(0))
    for _ in range(2):
        table.upsert(create_scores("a", (2, 0.9)), keys_df)
        assert collect_sorted_tuples(table.read()) == [(1, None, 0.5), (2, 0.9, None)]
    assert table.has("b") and not table.has("c")


def test_merge_submissions_left_joins_onto_first_submission(spark, tmp_path):
    submissions = {
        "first": [(2**60 + 1, 1 / 3), (2, 1e-9)],
        "second": [(3, 0.5), (2, 0.25)],
    }
    schema = "sk_id_curr bigint, p double"
    paths = {
        name: write_submission(
            create_df(spark, schema, *rows), "p", str(tmp_path), name
        )
        for name, rows in submissions.items()
    }
    merged_df = merge_submissions(spark, paths)
    assert merged_df.columns == ["sk_id_curr", "first", "second"]
    assert collect_sorted_tuples(merged_df) == [
        (2, 1e-9, 0.25),
        (2**60 + 1, 1 / 3, None),
    ]
    with pytest.raises(MissingScoresError, match="'second': 1"):
        validate_no_null_scores(merged_df)


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_output_path_must_be_strictly_inside_output_dir(name):
    with pytest.raises(ValueError, match="inside"):
        resolve_output_path("out", name)


def test_train_and_test_tables_are_written_without_sparse_columns(
    spark, medium_dir, tmp_path
):
    limit = NullLimit("n_null", 600)
    report_df = drop_sparse_columns(spark, medium_dir, str(tmp_path), limit)
    dropped_columns = [
        row.column_name for row in report_df.filter("drop_by_count").collect()
    ]
    assert sorted(dropped_columns) == ["car_age", "dwelling_area", "referral_channel"]
    for name in ("application_train", "application_test"):
        output_df = spark.read.parquet(str(tmp_path / f"dense/{name}.parquet"))
        assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
            read_table(spark, medium_dir, name).drop(*dropped_columns)
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(monkeypatch, master):
    monkeypatch.setenv(LOCAL_WORK_DIR_ENV_VAR, "on-one-machine")
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
