"""Scale numeric columns and prepare a model-ready feature matrix."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    count,
    lit,
    sort_array,
    struct,
    transform,
)

from riskframe.functions.literals import typed_literal, double_sql, quoted
from riskframe.operators.columns import with_sql_columns
from riskframe.operators.distributions import compute_moments
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.shares import (
    ROW_COUNT_POSITION,
    explode_sparse_entries,
    make_sparse_column,
    get_sparse_widths,
    extract_sparse_positions,
)
from riskframe.preprocessing.base import ColumnEstimator, FittedStage
from riskframe.preprocessing.impute import FillGaps


class Rescale(FittedStage):
    """Maps x to (x - offset) / scale, without clipping. Nulls are preserved."""

    @classmethod
    def of(
        cls, columns: Sequence[str], scales: Mapping[str, tuple[float, float]]
    ) -> "Rescale":
        """Create a stage that drops columns not in ``scales`` and scales constant columns by 1."""
        return cls(
            scales={
                column: [offset, scale or 1.0]
                for column, (offset, scale) in scales.items()
            },
            dropped=[column for column in columns if column not in scales],
        )

    @property
    def scales(self) -> dict[str, list[float]]:
        """The offset and scale of each column."""
        return self.learned["scales"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scale_exprs = {
            column: f"({quoted(column)} - {double_sql(offset)}) / {double_sql(scale)}"
            for column, (offset, scale) in self.scales.items()
        }
        return with_sql_columns(dataset.drop(*self.learned["dropped"]), scale_exprs)


class MinMaxScaler(ColumnEstimator):
    """Scales the training range to [0, 1]. Unlike MLlib's, it maps a constant column to 0."""

    def _fit(self, dataset: DataFrame) -> Rescale:
        bounds_df = compute_moments(dataset, self.columns).select(
            "column_name", "min_value", "max_value"
        )
        scales = {
            column: (low, high - low)
            for column, low, high in bounds_df.dropna().collect()
        }
        return Rescale.of(self.columns, scales)


class Standardizer(ColumnEstimator):
    """Standardises columns to zero mean and unit population variance on the training data."""

    def _fit(self, dataset: DataFrame) -> Rescale:
        stats_df = compute_moments(dataset, self.columns).select(
            "column_name", "mean", "stddev"
        )
        scales = {
            column: (mean, stddev)
            for column, mean, stddev in stats_df.dropna().collect()
        }
        return Rescale.of(self.columns, scales)


class SparseRescaler(FittedStage):
    """Imputes and scales the sparse column ``name``, as `FillGaps` and `Rescale` do for scalars."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name, offsets, scales = (
            self.learned[key] for key in ("name", "origins", "units")
        )
        fill_entries = typed_literal(
            self.learned["fills"], "array<struct<position: int, value: double>>"
        )

        def make_zero_entry(position: Column) -> Column:
            return struct(position.alias("position"), lit(0.0).alias("value"))

        def rescale(entry: Column) -> Column:
            offset, scale = (
                typed_literal(values, "array<double>")[entry.position]
                for values in (offsets, scales)
            )
            return entry.withField("value", (entry.value - offset) / scale)

        entries = coalesce(quoted(name), fill_entries)
        # A nonzero offset (no training row had a 0) shifts implicit zeros, so make them explicit.
        if shifted_positions := [
            position for position, offset in enumerate(offsets) if offset
        ]:
            missing_positions = array_except(lit(shifted_positions), entries.position)
            entries = sort_array(
                concat(entries, transform(missing_positions, make_zero_entry))
            )
        scaled = make_sparse_column(transform(entries, rescale), name, len(scales))
        return dataset.select(
            *(
                scaled if column == name else quoted(column)
                for column in dataset.columns
            )
        )


class MatrixPreparer(ColumnEstimator):
    """Imputes the exact median, then scales the training range to [0, 1].

    Median imputation does not change a column's range, so both stages come from a single fit.
    In a sparse column of shares, a position that is 0 in over half of the rows has a median and
    minimum of 0, so medians are only computed for the few remaining positions.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        sparse_widths = {
            name: n
            for name, n in get_sparse_widths(dataset).items()
            if name in self.columns
        }
        scalar_columns = [name for name in self.columns if name not in sparse_widths]
        scales, frequent_positions = {}, {}
        for name, width in sparse_widths.items():
            scales[name], positions = _profile_sparse(dataset, name, width)
            frequent_positions[name] = {
                position: f"{name}[{position}]" for position in positions
            }
            dataset = extract_sparse_positions(dataset, name, frequent_positions[name])
        extracted_columns = [
            column
            for columns in frequent_positions.values()
            for column in columns.values()
        ]
        column_stats = exact_quantiles(
            dataset, scalar_columns + extracted_columns, [0.5]
        )
        medians = {column: stats.quantiles[0] for column, stats in column_stats.items()}
        ranges = {
            name: (stats.minimum, stats.maximum - stats.minimum)
            for name, stats in column_stats.items()
        }

        imputer = FillGaps.of(scalar_columns, medians)
        stages = [
            imputer,
            Rescale.of(imputer.kept, {name: ranges[name] for name in imputer.kept}),
        ]
        for name, width in sparse_widths.items():
            fill_entries, offsets = [], [0.0] * width
            for position, column in frequent_positions[name].items():
                fill_entries.append({"position": position, "value": medians[column]})
                offsets[position], scales[name][position] = ranges[column]
            nonzero_scales = [scale or 1.0 for scale in scales[name]]
            stages.append(
                SparseRescaler(
                    name=name, fills=fill_entries, origins=offsets, units=nonzero_scales
                )
            )
        return PipelineModel(stages)


def _profile_sparse(
    df: DataFrame, name: str, width: int
) -> tuple[list[float], list[int]]:
    """Return each position's maximum and the positions set in at least half the non-null rows."""
    stats_df = (
        explode_sparse_entries(df, name)
        .groupBy("position")
        .agg(count("value"), F.max("value"))
    )
    stats = {position: (n, max_value) for position, n, max_value in stats_df.collect()}
    n_rows, _ = stats.pop(ROW_COUNT_POSITION, (0, None))
    maxima = [
        stats[position][1] if position in stats else 0.0 for position in range(width)
    ]
    return maxima, sorted(
        position for position, (n, _) in stats.items() if 2 * n >= n_rows
    )
