"""Iteratively impute missing values by ridge regression of each column on all the others.

Each regression needs only the Gram matrix of the columns' current values. Among rows with the
same missingness pattern, each imputed value is the same linear function of the observed values.
A single pass that computes one Gram matrix per pattern is therefore enough for all regressions.
If there are too many patterns to collect to the driver, only the rows with the rarest patterns
are rescanned for each regression.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    get,
    posexplode_outer,
)

from riskframe.functions.literals import create_literal_df, double_sql, quoted
from riskframe.operators.columns import with_sql_columns
from riskframe.operators.distributions import compute_moments
from riskframe.preprocessing.base import ColumnEstimator, FittedStage
from riskframe.sources.workspace import materialize

# Maximum number of Gram matrix entries to collect to the driver (32 MB).
MAX_COLLECTED_SUMS = 4_000_000

# Each row is represented as a vector: a leading 1 for the intercept, then its standardised values.
# A step holds the target column's index in that vector and the regression weights that predict it.
ImputationStep = tuple[int, list[float]]


class RegressionImputer(ColumnEstimator):
    """Imputes each column from the others, fewest nulls first, for ``sweeps`` iterations.

    Columns are standardised using their observed values, and missing values are initialised to 0.
    ``penalty`` is the L2 regularisation strength; the intercept is not penalised. All-null columns
    are left unchanged.
    """

    def __init__(
        self,
        columns: Sequence[str],
        sweeps: int = 3,
        penalty: float = 1.0,
        max_fetched_sums: int = MAX_COLLECTED_SUMS,
    ):
        super().__init__(columns)
        self.sweeps = sweeps
        self.penalty = penalty
        self.max_fetched_sums = max_fetched_sums

    def _fit(self, dataset: DataFrame) -> "RegressionFill":
        column_stats = (
            compute_moments(dataset, self.columns).filter(col("n") > 0).collect()
        )
        column_stats.sort(key=lambda row: (-row.n, row.column_name))
        scales = {
            row.column_name: [row.mean, row.stddev or 1.0] for row in column_stats
        }
        n_rows = dataset.count()
        imputation_order = [
            index for index, row in enumerate(column_stats, 1) if row.n < n_rows
        ] * self.sweeps

        vectors = _with_vectors(dataset, scales).select("_gaps", "_vector")
        subsets = self._split_by_pattern(vectors, width=len(scales) + 1)
        steps = []
        for target in imputation_order:
            weights = self._solve(
                sum(subset.sums_where_known(target) for subset in subsets), target
            )
            steps.append((target, weights))
            for subset in subsets:
                subset.refill(target, weights)
        return RegressionFill(scales=scales, steps=steps)

    def _split_by_pattern(
        self, vectors: DataFrame, width: int
    ) -> list["_PatternSums | _SavedRows"]:
        """Aggregate the most frequent patterns within the collect limit; keep the rest as rows."""
        max_patterns = self.max_fetched_sums // width**2
        pattern_counts = (
            vectors.groupBy("_gaps").count().orderBy(desc("count"), "_gaps")
        )
        patterns = [
            {"_gaps": pattern}
            for pattern, _ in pattern_counts.limit(max_patterns + 1).collect()
        ]
        if len(patterns) <= max_patterns:
            return [_PatternSums(vectors, width)]
        top_patterns = create_literal_df(
            vectors.sparkSession, patterns[:max_patterns], "_gaps array<boolean>"
        )
        return [
            _PatternSums(
                vectors.join(broadcast(top_patterns), "_gaps", "left_semi"), width
            ),
            _DistributedRows(
                vectors.join(broadcast(top_patterns), "_gaps", "left_anti"), width
            ),
        ]

    def _solve(self, gram_matrix: np.ndarray, target: int) -> list[float]:
        predictors = np.flatnonzero(np.arange(len(gram_matrix)) != target)
        normal_matrix = gram_matrix[np.ix_(predictors, predictors)] + np.diag(
            self.penalty * (predictors > 0)
        )
        weights = np.zeros(len(gram_matrix))
        weights[predictors] = np.linalg.solve(
            normal_matrix, gram_matrix[predictors, target]
        )
        return weights.tolist()


class RegressionFill(FittedStage):
    """Applies the fitted regressions to each row in order. Observed values are unchanged."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = self.learned["scales"]
        predicted_df = _apply_imputation_steps(
            _with_vectors(dataset, scales), self.learned["steps"]
        )
        fill_exprs = {}
        for index, (name, (mean, scale)) in enumerate(scales.items(), 1):
            prediction = f"_vector[{index}] * {double_sql(scale)} + {double_sql(mean)}"
            fill_exprs[name] = f"coalesce({quoted(name)}, {prediction})"
        return with_sql_columns(predicted_df, fill_exprs).drop("_gaps", "_vector")


class _PatternSums:
    """Rows summarised on the driver as one Gram matrix per missingness pattern."""

    def __init__(self, vectors: DataFrame, width: int):
        gram_by_pattern = defaultdict(list)
        for pattern, _, row in sorted(
            _compute_gram_matrix(vectors, width, by=["_gaps"]).collect()
        ):
            gram_by_pattern[tuple(pattern)].append(row)
        self.gaps = np.array(list(gram_by_pattern), dtype=bool).reshape(-1, width)
        self.sums = np.array(list(gram_by_pattern.values())).reshape(-1, width, width)

    def sums_where_known(self, target: int) -> np.ndarray:
        return self.sums[~self.gaps[:, target]].sum(axis=0)

    def refill(self, target: int, weights: list[float]) -> None:
        """Re-impute ``target``: applying a linear map M to the rows turns Gram G into M G M^T."""
        linear_map = np.eye(len(weights))
        is_missing = self.gaps[:, target]
        linear_map[target] = weights
        self.sums[is_missing] = linear_map @ self.sums[is_missing] @ linear_map.T


class _DistributedRows:
    """Rows that stay on the cluster and are rescanned for every regression."""

    def __init__(self, vectors: DataFrame, width: int):
        self.vectors = materialize(vectors)
        self.width = width
        self.unsaved: list[ImputationStep] = []

    def sums_where_known(self, target: int) -> np.ndarray:
        observed_df = _apply_imputation_steps(
            self.vectors.filter(~get("_gaps", target)), self.unsaved
        )
        gram_matrix = np.zeros((self.width, self.width))
        for index, row in _compute_gram_matrix(observed_df, self.width).collect():
            gram_matrix[index] = row
        return gram_matrix

    def refill(self, target: int, weights: list[float]) -> None:
        """Queue a step, materialising the rows about once per sweep to limit recomputation."""
        self.unsaved = [*self.unsaved, (target, weights)]
        if len(self.unsaved) == self.width:
            self.vectors, self.unsaved = (
                materialize(_apply_imputation_steps(self.vectors, self.unsaved)),
                [],
            )


def _with_vectors(df: DataFrame, scales: dict[str, list[float]]) -> DataFrame:
    """Add each row's standardised ``_vector`` and its missing-value mask, ``_gaps``."""
    value_exprs = [double_sql(1)]
    mask_exprs = ["false"]
    for name, (mean, scale) in scales.items():
        value_exprs.append(
            f"coalesce(({quoted(name)} - {double_sql(mean)}) / {double_sql(scale)}, 0)"
        )
        mask_exprs.append(f"{quoted(name)} IS NULL")
    return with_sql_columns(
        df,
        {
            "_vector": f"array({', '.join(value_exprs)})",
            "_gaps": f"array({', '.join(mask_exprs)})",
        },
    )


def _apply_imputation_steps(
    vectors: DataFrame, steps: Sequence[ImputationStep]
) -> DataFrame:
    """Apply the imputation steps in order to each row's missing values.

    Each step depends on the previous one. As inlined expressions, the chain is too long for Spark
    codegen, and an array loop in SQL is far slower than one matrix product per step and batch.
    The UDF references nothing in this package, so executors do not need it installed.
    """

    @arrow_udf("array<double>")
    def impute_batch(batch: pa.Array, masks: pa.Array) -> pa.Array:
        matrix = np.array(batch.flatten()).reshape(len(batch), -1)
        is_missing = np.array(masks.flatten()).reshape(matrix.shape)
        for target, weights in steps:
            row_mask = is_missing[:, target]
            matrix[row_mask, target] = matrix[row_mask] @ weights
        return pa.ListArray.from_arrays(
            range(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )

    return (
        vectors.withColumn("_vector", impute_batch("_vector", "_gaps"))
        if steps
        else vectors
    )


def _compute_gram_matrix(
    vectors: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's Gram matrix (X^T X), returning one record per matrix row."""
    exploded_df = vectors.select(
        *by, "_vector", posexplode_outer("_vector").alias("index", "entry")
    )
    sums_sql = ", ".join(
        f"sum(entry * _vector[{column_index}])" for column_index in range(width)
    )
    return exploded_df.groupBy(*by, "index").agg(expr(f"array({sums_sql})"))
