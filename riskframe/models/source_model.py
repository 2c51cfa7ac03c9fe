"""Per-source models that turn raw tables into a probability of default for each applicant."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.catalog import SOURCES, Source
from riskframe.models.learners import Learner
from riskframe.models.persistence import load_components, save_components
from riskframe.models.scorer import SCORE_COL, Scorer, score_out_of_fold
from riskframe.preprocessing.base import ColumnEstimator
from riskframe.preprocessing.drop import DropColumns
from riskframe.preprocessing.encode import OneHotFlags
from riskframe.session import map_concurrently
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import Tables, union_applications, split_by_label
from riskframe.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceModel:
    """A feature source with its fitted encoders and scorer."""

    source: Source
    encoders: Sequence[Transformer]
    scorer: Scorer

    @staticmethod
    def fit(
        source: Source, tables: Tables, learner: Learner | None = None
    ) -> "SourceModel":
        """Fit on the training applications, using the source's learner by default."""
        return SourceFeatures.build(source, tables, tables["application_train"]).fit(
            learner
        )

    def score(self, tables: Tables, applications: DataFrame) -> DataFrame:
        """Score ``applications``, reading only this source's history from ``tables``."""
        return self.scorer.score(
            self.source.recipe(tables, applications, *self.encoders)
        )

    def split_counts(self) -> dict[str, int]:
        """Count tree splits per feature, naming one-hot features ``<column>_<value>``."""
        display_names = {
            f"{encoder.name}[{position}]": f"{column}_{value}"
            for encoder in self.encoders
            if isinstance(encoder, OneHotFlags)
            for position, column, value in encoder.categories(
                SparkSession.active()
            ).collect()
        }
        return {
            display_names.get(name, name): count
            for name, count in self.scorer.split_counts().items()
        }

    def save(self, path: str) -> None:
        """Save to a directory that must not exist yet."""
        encoders = PipelineModel(list(self.encoders))
        save_components(
            {"source": self.source.name, "encoders": encoders, **vars(self.scorer)},
            path,
        )

    @classmethod
    def load(cls, path: str) -> "SourceModel":
        components = load_components(path)
        scorer = Scorer(components["preparation"], components["heads"])
        return cls(SOURCES[components["source"]], components["encoders"].stages, scorer)


@dataclass(frozen=True)
class SourceFeatures:
    """A source's features, aggregated once and materialized for both fitting and scoring."""

    source: Source
    encoders: Sequence[Transformer]
    rows: DataFrame

    @classmethod
    def build(
        cls, source: Source, tables: Tables, applications: DataFrame | None = None
    ) -> "SourceFeatures":
        """Build features for ``applications``, defaulting to all training and test applications."""
        applications = (
            union_applications(tables) if applications is None else applications
        )
        spark = applications.sparkSession
        encoders = list(
            map_concurrently(
                spark, lambda fit_encoder: fit_encoder(tables), source.encoders
            )
        )
        return cls(
            source,
            encoders,
            materialize(source.recipe(tables, applications, *encoders)),
        )

    @property
    def labelled(self) -> DataFrame:
        return split_by_label(self.rows)[0]

    @property
    def dropped(self) -> list[str]:
        """The input columns dropped for having too many nulls, sorted by code point."""
        stages = (
            stage
            for encoder in self.encoders
            for stage in getattr(encoder, "stages", [])
        )
        return sorted(
            name
            for stage in stages
            if isinstance(stage, DropColumns)
            for name in stage.dropped
        )

    @property
    def preparation(self) -> ColumnEstimator:
        feature_cols = [
            name for name in self.rows.columns if name not in (APPLICANT_ID, LABEL)
        ]
        return self.source.preparation(feature_cols)

    def fit(self, learner: Learner | None = None) -> SourceModel:
        """Fit the preprocessor and the model on the labelled rows only."""
        learners = {SCORE_COL: learner or self.source.learner}
        scorer = Scorer.fit(self.labelled, self.preparation, learners)
        if logger.isEnabledFor(logging.INFO) and (tree_sizes := scorer.tree_sizes()):
            depths, splits = zip(*tree_sizes)
            summary = f"{len(tree_sizes)} trees of depth up to {max(depths)}, {sum(splits)} splits"
            logger.info(
                "%s: %s on %d features", self.source.name, summary, len(scorer.features)
            )
        return SourceModel(self.source, self.encoders, scorer)

    def fit_and_score(
        self, learner: Learner | None = None, n_folds: int = 1
    ) -> DataFrame:
        """Fit the model and return the key, label and ``score`` of every row.

        With one fold, labelled rows are scored in-sample. With more, each is assigned a ``fold``
        and scored out-of-fold, so it is unseen by the model just as a new applicant would be.
        """
        learner = learner or self.source.learner
        if n_folds > 1:
            return materialize(
                score_out_of_fold(self.rows, self.preparation, learner, n_folds)
            )
        return materialize(self.fit(learner).scorer.score(self.rows))
