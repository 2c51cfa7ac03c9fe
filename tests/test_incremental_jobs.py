"""Tests that streaming jobs and monthly refreshes match a full batch run, even after restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.features import bureau, card, installments
from riskframe.models.learners import Boosted
from riskframe.plans.card_refresh import merge_card_delivery
from riskframe.plans.ingest import bureau_csv_ingest
from riskframe.sources import saved_tables
from riskframe.sources.clustered import rows_for_keys
from riskframe.sources.saved_tables import UpsertTable
from riskframe.sources.tables import TableCatalog, read_table
from riskframe.streaming import features, jobs, scoring
from riskframe.streaming.ingest import read_ingested_bureau_lines
from riskframe.streaming.sinks import CheckpointMismatchError
from tests.comparison import assert_tables_equal
from tests.helpers import (
    read_applications,
    count_scanned_rows,
    to_pandas,
    collect_sorted_tuples,
)


class IncrementalFileSource:
    """Writes a table to a stream's input directory one Parquet file at a time."""

    def __init__(self, data_dir: str, table: str, base_dir: Path, n_parts: int):
        self.path = base_dir / "inbox"
        self.path.mkdir()
        self.arguments = {"inbox": str(self.path), "output_dir": str(base_dir / "out")}
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        self.parts = [rows[start::n_parts] for start in range(n_parts)]

    def hold_back_one_row(self) -> None:
        rows = self.parts.pop()
        self.parts += [rows[:1], rows[1:]]

    def deliver(self) -> None:
        pq.write_table(self.parts.pop(), self.path / f"{len(self.parts)}.parquet")


@pytest.fixture
def rows_scanned(monkeypatch) -> list[float]:
    """Record the fraction of stored rows scanned by each key lookup in a stream."""
    scan_fractions = []

    def rows_for_keys_spy(table, batch, key):
        matched_df = rows_for_keys(table, batch, key)
        scan_fractions.append(count_scanned_rows(matched_df) / table.count())
        return matched_df

    for module in (features, saved_tables, scoring):
        monkeypatch.setattr(module, "rows_for_keys", rows_for_keys_spy)
    return scan_fractions


def assert_matches_batch(incremental_df, batch_df) -> None:
    """Assert that the incremental and batch results are equal on their common columns."""
    common_columns = [
        name for name in incremental_df.columns if name in batch_df.columns
    ]
    assert len(common_columns) > 3
    assert_tables_equal(
        incremental_df.select(common_columns).toArrow(),
        batch_df.select(common_columns).toArrow(),
    )


@pytest.mark.parametrize("last_written", ["parts", "features"])
def test_payments_are_counted_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, last_written
):
    source = IncrementalFileSource(
        odd_dir, "installments_payments", tmp_path, n_parts=2
    )
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, rows, delivery):
        result = original_upsert(table, rows, delivery)
        if table.path.endswith(last_written):
            raise RuntimeError("stopped for the test")
        return result

    source.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        jobs.follow_payments(spark, **source.arguments)
    source.deliver()
    stored = jobs.follow_payments(spark, **source.arguments)
    assert_matches_batch(stored, installments.delinquency_features(spark, odd_dir))


def test_bureau_rollup_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(odd_dir, "bureau_balance", tmp_path, n_parts=2)
    while source.parts:
        source.deliver()
        stored = jobs.follow_bureau_balances(
            spark, data_dir=odd_dir, **source.arguments
        )
    expected = bureau.bureau_features(spark, odd_dir).dropna(
        subset="months_balance_min_mean"
    )
    assert_matches_batch(stored, expected)


def test_late_arriving_older_credit_does_not_overwrite_latest(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(odd_dir, "bureau", tmp_path, n_parts=3)
    while source.parts:
        source.deliver()
    latest = jobs.follow_bureau_reports(spark, files_per_batch=1, **source.arguments)
    assert_matches_batch(latest, bureau.latest_bureau_credit(spark, odd_dir))


def test_line_ingestion_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(odd_dir, "bureau_csv_lines", tmp_path, n_parts=2)
    source.deliver()
    jobs.follow_bureau_lines(spark, **source.arguments)
    # Simulate a failure between writing a batch and committing it to the checkpoint.
    shutil.rmtree(tmp_path / "out/ingested_lines_progress/commits")
    source.deliver()
    summary = jobs.follow_bureau_lines(spark, **source.arguments)

    expected_counts = (
        read_table(spark, odd_dir, "bureau_csv_lines").groupBy("file_name").count()
    )
    actual_counts = summary.selectExpr(
        "file_name", "n_skipped + n_accepted + n_rejected"
    )
    assert collect_sorted_tuples(actual_counts) == collect_sorted_tuples(
        expected_counts
    )
    stored = read_ingested_bureau_lines(spark, source.arguments["output_dir"])
    assert_matches_batch(stored.records(), bureau_csv_ingest(spark, odd_dir))


def test_streamed_applications_are_scored_exactly_once_and_match_batch(
    spark, odd_dir, tmp_path
):
    tables = TableCatalog(spark, odd_dir)
    model_dir = str(tmp_path / "model")
    scoring.publish_application_model(tables, model_dir, Boosted(trees=2))
    source = IncrementalFileSource(odd_dir, "application_test", tmp_path, n_parts=2)
    while source.parts:
        source.deliver()
        scores = jobs.run_application_scoring(
            spark, model_dir=model_dir, **source.arguments
        )
    batch_scores = scoring.score_applications(tables["application_test"], model_dir)
    assert (
        collect_sorted_tuples(scores) == collect_sorted_tuples(batch_scores)
        and scores.select("score").distinct().count() > 4
    )


def test_streamed_scores_correlate_with_ratings_and_single_row_batch_scans_few_rows(
    spark, large_dir, tmp_path, rows_scanned
):
    model_dir = str(tmp_path / "model")
    jobs.publish_model(spark, large_dir, model_dir)
    source = IncrementalFileSource(large_dir, "application_test", tmp_path, n_parts=1)
    source.hold_back_one_row()
    while source.parts:
        rows_scanned.clear()
        source.deliver()
        scores = jobs.run_application_scoring(
            spark, model_dir=model_dir, **source.arguments
        )
    ratings = read_applications(large_dir, "application_test")["ext_source_2"]
    streamed_scores = to_pandas(scores, "sk_id_curr")["score"]
    assert (
        streamed_scores.index.equals(ratings.index)
        and streamed_scores.corr(ratings) < -0.1
    )
    assert len(rows_scanned) == 1 and 0 < rows_scanned[0] < 0.2


@pytest.mark.parametrize(
    "table, n_lookups", [("installments_payments", 1), ("bureau_balance", 2)]
)
def test_single_applicant_batch_scans_small_fraction_of_stored_rows(
    spark, large_dir, tmp_path, rows_scanned, table, n_lookups
):
    run_stream = {
        "installments_payments": jobs.follow_payments,
        "bureau_balance": partial(jobs.follow_bureau_balances, data_dir=large_dir),
    }[table]
    source = IncrementalFileSource(large_dir, table, tmp_path, n_parts=1)
    source.hold_back_one_row()
    while source.parts:
        rows_scanned.clear()
        source.deliver()
        run_stream(spark, **source.arguments)
    assert len(rows_scanned) == n_lookups and all(
        0 < fraction < 0.25 for fraction in rows_scanned
    )


@pytest.mark.parametrize(
    "follow, table, stored",
    [
        (jobs.follow_bureau_reports, "bureau", "features"),
        (jobs.follow_bureau_lines, "bureau_csv_lines", "ingested_lines"),
    ],
)
def test_table_restored_without_checkpoint_is_rejected(
    spark, small_dir, tmp_path, follow, table, stored
):
    source = IncrementalFileSource(small_dir, table, tmp_path, n_parts=1)
    source.deliver()
    follow(spark, **source.arguments)
    shutil.copytree(tmp_path / "out" / stored, tmp_path / "restored" / stored)
    with pytest.raises(CheckpointMismatchError, match=f"{stored}_progress"):
        follow(spark, str(source.path), str(tmp_path / "restored"))


def test_card_merge_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    snapshots = read_table(spark, odd_dir, "credit_card_balance")
    older = snapshots.where("months_balance < -1")
    newest = snapshots.where("months_balance >= -1")
    merge_card_delivery(older, "older", str(tmp_path))
    merged = merge_card_delivery(newest, "newest", str(tmp_path))
    assert_matches_batch(merged, card.card_features(spark, odd_dir))
    assert collect_sorted_tuples(
        merge_card_delivery(newest, "newest", str(tmp_path))
    ) == collect_sorted_tuples(merged)

    existing_ids, incoming_ids = (
        {row.sk_id_curr for row in df.collect()} for df in (older, newest)
    )
    expected_actions = dict.fromkeys(existing_ids, "kept") | dict.fromkeys(
        incoming_ids, "inserted"
    )
    expected_actions |= dict.fromkeys(existing_ids & incoming_ids, "updated")
    assert (
        dict(merged.select("sk_id_curr", "merge_action").collect()) == expected_actions
    )
