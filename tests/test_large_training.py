"""Tests that training on large inputs uses few partitions and stays within the cache budget."""

import time
from dataclasses import dataclass, field

import pytest
from pyspark.ml import PipelineModel

from riskframe.models import catalog, learners
from riskframe.models.scorer import Scorer, score_out_of_fold
from riskframe.models.source_model import SourceFeatures
from riskframe.preprocessing.impute import GapMarker
from riskframe.session import ResourceLimiter

STUMP = learners.Boosted(trees=1, max_depth=1)


@dataclass
class PartitionRecordingLearner(learners.Learner):
    """Wraps ``learner`` and records the partition count of each training set passed to ``fit``."""

    learner: learners.Learner
    partitions: list[int] = field(default_factory=list)

    def fit(self, training):
        self.partitions.append(training.rows.rdd.getNumPartitions())
        return self.learner.fit(training)


def create_applicants_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id AS sk_id_curr",
        "hash(id) / 1e9 AS x",
        "int(x + hash(-id) / 1e9 > 1) AS target",
    )


def test_fold_partition_count_stays_bounded_for_large_input(spark):
    recorder = PartitionRecordingLearner(STUMP)
    scores = score_out_of_fold(
        create_applicants_df(spark, 300_000), GapMarker(["x"]), recorder, n_folds=2
    )
    assert recorder.partitions == [12, 12] and scores.count() == 300_000


@pytest.mark.parametrize("cells_per_core, at_once", [(1, 1), (1_000_000, 3)])
def test_concurrent_fits_are_limited_by_cache_budget(
    spark, monkeypatch, cells_per_core, at_once
):
    monkeypatch.setattr(learners, "CACHED_CELLS_PER_CORE", cells_per_core)
    active_fits, concurrency_samples = [], []

    class SlowLearner(learners.Learner):
        def fit(self, training):
            active_fits.append(self)
            time.sleep(1)
            concurrency_samples.append(len(active_fits))
            active_fits.remove(self)
            return PipelineModel([])

    Scorer.fit(
        create_applicants_df(spark, 100),
        GapMarker(["x"]),
        {name: SlowLearner() for name in "abc"},
    )
    assert len(concurrency_samples) == 3 and max(concurrency_samples) == at_once


def test_resource_limiter_releases_capacity_on_failure():
    limiter = ResourceLimiter()
    for _ in range(2):
        with pytest.raises(KeyError), limiter.using(5, limit=1):
            raise KeyError


def test_large_source_model_retrains_on_few_partitions_and_scores_all_rows(spark):
    recorder = PartitionRecordingLearner(STUMP)
    features = SourceFeatures(
        catalog.DELINQUENCY, [], create_applicants_df(spark, 150_000)
    )
    scores = features.fit_and_score(recorder).filter("score BETWEEN 0 AND 1")
    assert recorder.partitions == [12] and scores.count() == 150_000
