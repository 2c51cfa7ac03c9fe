"""Impute missing values with one training statistic per column.

Columns that are entirely missing in the training data have no fill value and are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, nvl

from riskframe.functions.literals import double_sql, quoted
from riskframe.functions.missing import finite_sql
from riskframe.operators.columns import (
    column_name,
    get_numeric_columns,
    with_sql_columns,
)
from riskframe.operators.distributions import compute_moments
from riskframe.operators.profiling import (
    MAX_DISCRETE_VALUES,
    approximate_distinct_sql,
    infer_roles_and_fill_values,
    compute_value_summaries,
)
from riskframe.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_finite_values,
)
from riskframe.preprocessing.base import ColumnEstimator, FittedStage

MISSING_VALUE_SENTINEL = -1e300


class FillGaps(FittedStage):
    """Fills null strings and null or non-finite numbers. Numeric columns are cast to double."""

    @classmethod
    def of(
        cls, columns: Sequence[str], fill_values: Mapping[str, str | float | None]
    ) -> "FillGaps":
        return cls(fills={column: fill_values.get(column) for column in columns})

    @property
    def kept(self) -> list[str]:
        """The columns that had observed training values, in fitted order."""
        return [
            column
            for column, fill_value in self.learned["fills"].items()
            if fill_value is not None
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dropped_columns = []
        string_exprs = {}
        numeric_exprs = {}
        for column, fill_value in self.learned["fills"].items():
            if fill_value is None:
                dropped_columns.append(column)
            elif isinstance(fill_value, str):
                string_exprs[column] = nvl(quoted(column), lit(fill_value))
            else:
                numeric_exprs[column] = finite_sql(
                    quoted(column), otherwise=double_sql(fill_value)
                )
        return with_sql_columns(
            dataset.drop(*dropped_columns).withColumns(string_exprs), numeric_exprs
        )


class GapMarker(ColumnEstimator):
    """Imputes a very low sentinel so trees can split on missingness. Fitting reads no data."""

    def _fit(self, dataset: DataFrame) -> FillGaps:
        return FillGaps(fills=dict.fromkeys(self.columns, MISSING_VALUE_SENTINEL))


class MedianImputer(ColumnEstimator):
    """Imputes the median. ``exact=False`` approximates it with a single-pass quantile sketch."""

    def __init__(self, columns: Sequence[str], exact: bool = True):
        super().__init__(columns)
        self.exact = exact

    def _fit(self, dataset: DataFrame) -> FillGaps:
        if self.exact:
            column_stats = exact_quantiles(dataset, self.columns, [0.5])
            medians = {
                column: stats.quantiles[0] for column, stats in column_stats.items()
            }
        else:
            rows = approximate_quantiles(dataset, self.columns, [0.5]).collect()
            medians = {row.column_name: row.quantiles[0] for row in rows if row.n}
        return FillGaps.of(self.columns, medians)


class MeanImputer(ColumnEstimator):
    """Imputes the mean."""

    def _fit(self, dataset: DataFrame) -> FillGaps:
        means = (
            compute_moments(dataset, self.columns)
            .select("column_name", "mean")
            .collect()
        )
        return FillGaps.of(self.columns, dict(means))


class ModeImputer(ColumnEstimator):
    """Imputes the mode of string or numeric columns, breaking ties by the smallest value."""

    def _fit(self, dataset: DataFrame) -> FillGaps:
        rows = (
            compute_value_summaries(dataset, self.columns).collect()
            if self.columns
            else []
        )
        modes = {
            row.column_name: row.mode_text if row.is_text else row.mode_number
            for row in rows
        }
        return FillGaps.of(self.columns, modes)


class RoleImputer(ColumnEstimator):
    """Imputes the mode for string and discrete columns, and the mean for continuous ones.

    An approximate distinct count first identifies the clearly continuous columns, so exact value
    counts are only computed for the rest.
    """

    def __init__(self, columns: Sequence[str], max_discrete: int = MAX_DISCRETE_VALUES):
        super().__init__(columns)
        self.max_discrete = max_discrete

    def _fit(self, dataset: DataFrame) -> FillGaps:
        fill_values = self._means_of_continuous(dataset)
        if remaining_columns := [
            column for column in self.columns if column not in fill_values
        ]:
            for row in infer_roles_and_fill_values(
                dataset, remaining_columns, self.max_discrete
            ).collect():
                is_categorical = row.role == "categorical"
                fill_values[row.column_name] = (
                    row.fill_text if is_categorical else row.fill_number
                )
        return FillGaps.of(self.columns, fill_values)

    def _means_of_continuous(self, dataset: DataFrame) -> dict[str, float]:
        numeric_columns = [
            column for column in get_numeric_columns(dataset) if column in self.columns
        ]
        n_distinct = expr(approximate_distinct_sql("xxhash64(value)")).alias("n_values")
        by_column = unpivot_finite_values(dataset, numeric_columns).groupBy("column")
        stats_df = by_column.agg(avg("value").alias("mean"), n_distinct)
        continuous_df = stats_df.filter(col("n_values") > 2 * self.max_discrete)
        return dict(
            continuous_df.select(column_name(numeric_columns), "mean").collect()
        )
