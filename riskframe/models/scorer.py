"""Fit and apply named models that share a fitted preprocessing pipeline and feature order."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructType

from riskframe.functions.literals import quoted
from riskframe.models.learners import FEATURES_COL, Learner, TrainingSet
from riskframe.models.persistence import load_components, save_components
from riskframe.operators.columns import union_all
from riskframe.operators.sampling import count_by_class, assign_fold
from riskframe.operators.shares import get_sparse_widths
from riskframe.preprocessing.base import ColumnEstimator, FittedStage
from riskframe.session import map_concurrently
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.workspace import materialize

SCORE_COL = "score"
_PLACEHOLDER_COL = "_blank"


def get_key_and_label_columns(df: DataFrame) -> list[str]:
    """Return the names of the key column and, if present, the label column."""
    return [name for name in (APPLICANT_ID, LABEL) if name in df.columns]


class PlaceholderFeatureAdder(FittedStage):
    """Adds a constant feature so MLlib can train when all features are null in the training data."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(_PLACEHOLDER_COL, lit(0.0))


class SparseVectorConverter(FittedStage):
    """Converts sparse columns of the given ``widths`` to MLlib sparse vectors.

    Spark has no function to build a sparse vector, but it can parse one from JSON within the JVM.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, width in self.learned["widths"].items():
            quoted_name = quoted(name)
            fields_sql = f"0 AS type, {width} AS size, {quoted_name}.position AS indices, {quoted_name}.value AS values"
            vector_json = expr(f"to_json(struct(struct({fields_sql}) AS vector))")
            parsed = from_json(
                vector_json,
                StructType().add("vector", VectorUDT()),
                {"mode": "FAILFAST"},
            )
            vector_col = parsed["vector"].alias(
                f"_{name}", metadata={"ml_attr": {"num_attrs": width}}
            )
            dataset = dataset.select("*", vector_col)
        return dataset


class ProbabilityExtractor(FittedStage):
    """Extracts the preceding model's probability of label 1.

    The model's output columns are dropped so that they do not collide with the next model's.
    """

    @property
    def name(self) -> str:
        return self.learned["name"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "probability" in dataset.columns:
            probability = vector_to_array(col("probability"))[1]
        else:
            probability = least(greatest("prediction", lit(0.0)), lit(1.0))
        scored_df = dataset.withColumn(self.name, probability)
        return scored_df.drop("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class Scorer:
    """Fitted pipelines that score each row independently, without labels or training data.

    ``preparation`` ends by assembling the feature vector; ``heads`` holds each model followed by
    its `ProbabilityExtractor`. Scoring runs as a single projection and also supports streaming.
    """

    preparation: PipelineModel
    heads: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        preprocessor: ColumnEstimator,
        learners: Mapping[str, Learner],
    ) -> "Scorer":
        """Fit ``preprocessor``, whose columns are the features, then each learner on its output."""
        stages = [preprocessor.fit(train_df)]
        preprocessed_df = stages[0].transform(train_df)
        sparse_widths = get_sparse_widths(preprocessed_df)
        non_sparse_cols = set(preprocessed_df.columns) - set(sparse_widths)
        dense_cols = [name for name in preprocessor.columns if name in non_sparse_cols]
        widths = {
            name: sparse_widths[name]
            for name in preprocessor.columns
            if sparse_widths.get(name)
        }
        if not dense_cols:
            stages.append(PlaceholderFeatureAdder())
            dense_cols = [_PLACEHOLDER_COL]
        input_cols = [*dense_cols, *(f"_{name}" for name in widths)]
        stages += [
            SparseVectorConverter(widths=widths),
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL),
        ]
        assembled_df = PipelineModel(stages[1:]).transform(preprocessed_df)
        n_features = len(dense_cols) + sum(widths.values())
        training_set = TrainingSet.of(
            assembled_df, count_by_class(train_df, LABEL), n_features
        )

        def fit_head(name: str) -> list[Model]:
            return [training_set.train(learners[name]), ProbabilityExtractor(name=name)]

        heads = map_concurrently(train_df.sparkSession, fit_head, learners)
        return cls(
            PipelineModel(stages), PipelineModel(list(chain.from_iterable(heads)))
        )

    @property
    def features(self) -> list[str]:
        """Feature names in vector order, with sparse columns expanded to ``name[position]``."""
        return [name for name in self._slots() if name != _PLACEHOLDER_COL]

    def _slots(self) -> list[str]:
        *_, converter, assembler = self.preparation.stages
        widths = converter.learned["widths"]
        input_cols = assembler.getInputCols()
        sparse_features = (
            f"{name}[{position}]"
            for name, width in widths.items()
            for position in range(width)
        )
        return [*input_cols[: len(input_cols) - len(widths)], *sparse_features]

    @property
    def models(self) -> dict[str, Model]:
        stages = self.heads.stages
        return {
            extractor.name: model for model, extractor in zip(stages[::2], stages[1::2])
        }

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the key, label (if present), ``keep`` columns and a named probability per model."""
        passthrough_cols = [*get_key_and_label_columns(df), *keep]
        features_df = self.preparation.transform(df).select(
            *passthrough_cols, FEATURES_COL
        )
        return self.heads.transform(features_df).drop(FEATURES_COL)

    def split_counts(self, model_name: str = SCORE_COL) -> dict[str, int]:
        """Count how often the given model's trees split on each feature."""
        counts = Counter(
            re.findall(r"If \(feature (\d+) ", self.models[model_name].toDebugString)
        )
        indexed_features = enumerate(self._slots())
        return {
            feature: counts[str(index)]
            for index, feature in indexed_features
            if feature != _PLACEHOLDER_COL
        }

    def tree_sizes(self, model_name: str = SCORE_COL) -> list[tuple[int, int]]:
        """Return each tree's depth and split count, or an empty list if not a tree ensemble."""
        trees = getattr(self.models[model_name], "trees", [])
        return [(tree.depth, tree.numNodes // 2) for tree in trees]

    def save(self, path: str) -> None:
        """Save to a directory that must not exist yet."""
        save_components(vars(self), path)

    @classmethod
    def load(cls, path: str) -> "Scorer":
        return cls(**load_components(path))


def score_out_of_fold(
    df: DataFrame, preprocessor: ColumnEstimator, learner: Learner, n_folds: int = 5
) -> DataFrame:
    """Return each row's ``fold`` and its ``score`` from a pipeline fitted on the other folds.

    Unlabelled rows have a null fold and get the mean score across all fold models.
    """
    if n_folds < 2:
        raise ValueError("Scoring out of fold takes at least two folds.")
    fold_col = col("fold")
    folds_df = df.withColumn(
        "fold", when(isnotnull(LABEL), assign_fold(APPLICANT_ID, n_folds))
    )

    def score_fold(fold: int) -> DataFrame:
        scorer = Scorer.fit(
            folds_df.filter(fold_col != fold), preprocessor, {SCORE_COL: learner}
        )
        holdout_df = folds_df.filter(fold_col.isNull() | (fold_col == fold))
        return materialize(scorer.score(holdout_df, keep=["fold"]))

    scores_df = union_all(map_concurrently(df.sparkSession, score_fold, range(n_folds)))
    # Sum in sorted order so that identical rows get exactly the same floating-point mean.
    mean_score = expr(
        f"aggregate(sort_array(collect_list({SCORE_COL})), 0D, (a, b) -> a + b) / count(*)"
    )
    return scores_df.groupBy(APPLICANT_ID, LABEL, "fold").agg(
        mean_score.alias(SCORE_COL)
    )
