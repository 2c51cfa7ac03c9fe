"""Learners, each of which configures an MLlib estimator and its class weighting."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from riskframe.operators.sampling import (
    ClassCounts,
    balanced_weights,
    lookup_by_class,
    oversample,
)
from riskframe.session import ResourceLimiter
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.workspace import materialize

FEATURES_COL = "features"
WEIGHT_COL = "weight"

# Training scans the data hundreds of times, so a partition should be large enough to justify the
# task overhead and small enough to cache. In each pass, every task sends aggregates whose size is
# independent of its row count, so past a few partitions, fill them up before adding more.
MIN_ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 250_000
MAX_CELLS_PER_PARTITION = 16_000_000
MAX_SMALL_PARTITIONS = 12

# MLlib's trees cache 4 bytes per cell, plus a per-row overhead equivalent to this many cells.
ROW_OVERHEAD_CELLS = 50
CACHED_CELLS_PER_CORE = 100_000_000

_cache_limiter = ResourceLimiter()


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors with their keys and labels, partitioned for iterative training."""

    rows: DataFrame
    counts: ClassCounts
    n_features: int

    @classmethod
    def of(
        cls, assembled_df: DataFrame, class_counts: ClassCounts, n_features: int
    ) -> "TrainingSet":
        """Build a training set whose partitioning and row order depend only on the data.

        MLlib samples per partition, so this keeps models independent of both the input's storage
        layout and the cluster size.
        """
        n_rows = sum(class_counts.values())
        if n_rows == 0:
            raise ValueError("There are no labelled rows to train on.")
        min_partitions = min(MAX_SMALL_PARTITIONS, n_rows // MIN_ROWS_PER_PARTITION)
        partition_capacity = min(
            MAX_ROWS_PER_PARTITION, MAX_CELLS_PER_PARTITION / n_features
        )
        n_partitions = max(min_partitions, math.ceil(n_rows / partition_capacity), 2)
        train_df = assembled_df.select(APPLICANT_ID, LABEL, FEATURES_COL)
        partitioned_df = train_df.repartition(
            n_partitions, APPLICANT_ID
        ).sortWithinPartitions(APPLICANT_ID)
        return cls(materialize(partitioned_df), class_counts, n_features)

    def train(self, learner: "Learner") -> Model:
        """Fit ``learner`` once the running fits leave enough cache capacity for this data.

        Small fits run concurrently. Large ones run sequentially, because they would otherwise
        evict each other's cached rows and reread them from disk on every pass.
        """
        n_cells = sum(self.counts.values()) * (self.n_features + ROW_OVERHEAD_CELLS)
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        with _cache_limiter.using(n_cells, n_cores * CACHED_CELLS_PER_CORE):
            return learner.fit(self)


class Learner(ABC):
    """Base class for fitting a model that predicts the label of a `TrainingSet`."""

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> Model:
        """Fit a classifier with a ``probability``, or a regressor that predicts a probability."""


@dataclass(frozen=True, kw_only=True)
class WeightedLearner(Learner):
    """A learner whose estimator supports sample weights; ``weighting`` computes them per class."""

    weighting: Callable[[ClassCounts], dict[int, float]] = balanced_weights

    @abstractmethod
    def estimator(self, total_weight: float) -> Estimator:
        """Create the MLlib estimator, leaving its label and weight columns unset."""

    def fit(self, training_set: TrainingSet) -> Model:
        weights = self.weighting(training_set.counts)
        total_weight = sum(
            weights[label] * count for label, count in training_set.counts.items()
        )
        estimator = (
            self.estimator(total_weight).setLabelCol(LABEL).setWeightCol(WEIGHT_COL)
        )
        return estimator.fit(
            training_set.rows.withColumn(WEIGHT_COL, lookup_by_class(LABEL, weights))
        )


@dataclass(frozen=True, kw_only=True)
class Logistic(WeightedLearner):
    """Logistic regression that minimizes weighted log loss + ``penalty`` / 2 * squared L2 norm."""

    penalty: float = 1.0
    max_iterations: int = 500
    tolerance: float = 1e-6

    def estimator(self, total_weight: float) -> Estimator:
        # MLlib minimizes the mean loss rather than the sum, so scale the penalty to match.
        return LogisticRegression(
            regParam=self.penalty / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True, kw_only=True)
class Tree(WeightedLearner):
    """A single decision tree whose score is the weighted fraction of positives in a leaf.

    It is trained as a regressor on the 0/1 label. This chooses the same splits as Gini impurity
    and preserves leaves that MLlib's classifier would merge for sharing a majority class.
    """

    max_depth: int = 6
    bins: int = 64
    seed: int = 42

    def estimator(self, total_weight: float) -> Estimator:
        return DecisionTreeRegressor(
            maxDepth=self.max_depth, maxBins=self.bins, seed=self.seed
        )


@dataclass(frozen=True, kw_only=True)
class Forest(Tree):
    """A random forest that averages trees trained on bootstrap samples and feature subsets."""

    trees: int = 100

    def estimator(self, total_weight: float) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class Boosted(WeightedLearner):
    """Gradient-boosted trees.

    Each level of each tree requires a pass over the data, so the defaults use few trees and a high
    learning rate. Trees grow level-wise up to ``max_depth``. If set, ``max_leaves`` overrides it
    with the smallest depth that allows that many leaves, e.g. 5 for 30 or 31.
    """

    trees: int = 12
    rate: float = 0.2
    max_depth: int = 3
    max_leaves: int | None = None
    min_leaf_rows: int = 20
    row_share: float = 1.0
    feature_share: float = 1.0
    bins: int = 64
    seed: int = 42

    def estimator(self, total_weight: float) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.rate,
            maxDepth=(
                math.ceil(math.log2(self.max_leaves))
                if self.max_leaves
                else self.max_depth
            ),
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.bins,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class Network(Learner):
    """A multilayer perceptron with one sigmoid hidden layer, trained on balanced classes.

    MLlib's implementation has no sample weights, so the minority class is oversampled instead.
    """

    hidden_units: int = 6
    iterations: int = 15
    seed: int = 42

    def fit(self, training_set: TrainingSet) -> Model:
        classifier = MultilayerPerceptronClassifier(
            labelCol=LABEL,
            layers=[training_set.n_features, self.hidden_units, 2],
            maxIter=self.iterations,
            seed=self.seed,
        )
        return classifier.fit(
            oversample(training_set.rows, APPLICANT_ID, LABEL, self.seed)
        )


LEARNER_KINDS = {
    learner_cls.__name__.lower(): learner_cls
    for learner_cls in (Logistic, Tree, Forest, Boosted, Network)
}


def configure_learner(learner: Learner, settings: Mapping[str, Any]) -> Learner:
    """Apply ``settings`` to a copy of ``learner``, or to the defaults of ``kind`` if it is set."""
    overrides = {name: value for name, value in settings.items() if name != "kind"}
    return replace(
        LEARNER_KINDS[settings["kind"]]() if "kind" in settings else learner,
        **overrides,
    )
