"""Reduce numeric columns to the fewest principal components that explain most of the variance."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sqrt

from riskframe.operators.distributions import compute_moments
from riskframe.preprocessing.base import ColumnEstimator, FittedStage
from riskframe.preprocessing.impute import FillGaps
from riskframe.preprocessing.scale import Rescale


class VarianceReducer(ColumnEstimator):
    """Mean-imputes, standardises, and keeps enough components to explain ``variance_share``.

    Constant columns are excluded. The last stage of the fitted pipeline is a
    `TopComponentSelector`.
    """

    def __init__(self, columns: Sequence[str], variance_share: float = 0.9):
        super().__init__(columns)
        self.variance_share = variance_share

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        nonconstant_df = compute_moments(dataset, self.columns).filter(
            col("min_value") < col("max_value")
        )
        n_rows = dataset.count()
        # Mean imputation adds values with zero deviation, so scale the stddev down to match.
        scales = {
            row.column_name: (row.mean, row.stddev * math.sqrt(row.n / n_rows))
            for row in nonconstant_df.collect()
        }
        input_columns = [column for column in self.columns if column in scales]
        if not input_columns:
            raise ValueError("No column varies, so there are no principal components.")
        preprocessing_stages = [
            FillGaps.of(
                input_columns, {column: mean for column, (mean, _) in scales.items()}
            ),
            Rescale.of(input_columns, scales),
            VectorAssembler(inputCols=input_columns, outputCol="_standardized"),
        ]
        pca_model = PCA(
            k=len(input_columns), inputCol="_standardized", outputCol="_rotated"
        ).fit(PipelineModel(preprocessing_stages).transform(dataset))
        variance_ratios = pca_model.explainedVariance.toArray()
        n_components = (
            np.searchsorted(np.cumsum(variance_ratios), self.variance_share) + 1
        )
        selector = TopComponentSelector(
            n_inputs=len(input_columns), shares=variance_ratios[:n_components].tolist()
        )
        return PipelineModel([*preprocessing_stages, pca_model, selector])


class TopComponentSelector(FittedStage):
    """Adds each row's top ``components``, their L2 norm, and the L2 norm of the residual."""

    @property
    def n_inputs(self) -> int:
        return self.learned["n_inputs"]

    @property
    def shares(self) -> list[float]:
        """The explained variance ratio of each retained component, in descending order."""
        return self.learned["shares"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_components = len(self.shares)
        projected_df = dataset.withColumn("_rotated", vector_to_array(col("_rotated")))
        components = F.slice("_rotated", 1, n_components)
        residual = F.slice("_rotated", n_components + 1, self.n_inputs)
        outputs = {
            "components": components,
            "kept_norm": _l2_norm(components),
            "residual_norm": _l2_norm(residual),
        }
        return projected_df.withColumns(outputs).drop("_standardized", "_rotated")


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
