"""Distribution statistics of numeric columns for density, normal Q-Q and box plots."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    skewness,
    stddev_pop,
    try_divide,
    when,
)

from riskframe.functions.literals import create_literal_df
from riskframe.operators.columns import (
    build_column_index_df,
    column_name,
    lookup_by_column_index,
    union_all,
)
from riskframe.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_finite_values,
)
from riskframe.sources.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5


def _group_by_column(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group finite values by column index, keeping a group for columns that have none."""
    cells_df = union_all(
        [
            unpivot_finite_values(df, columns),
            build_column_index_df(df.sparkSession, columns),
        ]
    )
    return cells_df.groupBy("column")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, min, max, ``mean``, and population ``stddev`` and ``skewness`` per column."""
    min_value = F.min("value")
    max_value = F.max("value")
    # Floating-point sums are inexact, so detect constant columns by comparing min and max.
    has_variance = min_value < max_value
    summary_df = _group_by_column(df, columns).agg(
        count("value").alias("n"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        when(has_variance, avg("value")).otherwise(min_value).alias("mean"),
        when(has_variance, stddev_pop("value"))
        .otherwise(max_value - min_value)
        .alias("stddev"),
        when(has_variance, skewness("value")).alias("skewness"),
    )
    return summary_df.select(column_name(columns), *summary_df.columns[1:])


def compute_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Compute equal-width bins with count ``n`` and ``density`` for each non-constant column."""
    cells_df = unpivot_finite_values(df, columns)
    bounds_df = cells_df.groupBy("column").agg(
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("span"),
        count("value").alias("n_values"),
    )
    bounds_df = materialize(bounds_df.filter(col("span") > 0))
    bin_index = floor(n_bins * (col("value") - col("low")) / col("span"))
    # Both broadcasts are bounded by the schema: one row per column, and one per column and bin.
    counts_df = (
        cells_df.join(broadcast(bounds_df), "column")
        .groupBy("column", least(bin_index, lit(n_bins - 1)).cast("int").alias("bin"))
        .count()
    )
    bins_df = bounds_df.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    width = col("span") / n_bins
    n = coalesce("count", lit(0))
    return bins_df.join(broadcast(counts_df), ["column", "bin"], "left").select(
        column_name(columns),
        "bin",
        (col("low") + col("bin") * width).alias("bin_start"),
        width.alias("width"),
        n.alias("n"),
        try_divide(n, col("n_values") * width).alias("density"),
    )


def compute_qq_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair each column's exact percentiles 1 to 99 with the standard normal percentiles."""
    percents = range(1, 100)
    distributions = exact_quantiles(
        df, columns, [percent / 100 for percent in percents]
    )
    rows = (
        {
            "column_name": name,
            "percent": percent,
            "sample_quantile": quantile,
            "normal_quantile": NormalDist().inv_cdf(percent / 100),
        }
        for name, distribution in distributions.items()
        for percent, quantile in zip(percents, distribution.quantiles)
    )
    schema = "column_name string, percent int, sample_quantile double, normal_quantile double"
    return create_literal_df(df.sparkSession, rows, schema)


def compute_box_plot_stats(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute ``n``, quartiles, Tukey fences and the outlier count beyond each fence per column.

    The counts are exact for the returned fences even when the quartiles are approximate.
    """
    if exact:
        distributions = exact_quantiles(df, columns, QUARTILES)
        quartiles = {
            name: distribution.quantiles for name, distribution in distributions.items()
        }
    else:
        distributions = approximate_quantiles(df, columns, QUARTILES).collect()
        quartiles = {row.column_name: row.quantiles for row in distributions if row.n}
    return _count_outliers(df, columns, quartiles)


def _count_outliers(
    df: DataFrame, columns: Sequence[str], quartiles: Mapping[str, Sequence[float]]
) -> DataFrame:
    column_quartiles = lookup_by_column_index(
        [quartiles.get(name) for name in columns], "array<double>"
    )
    q1 = column_quartiles[0]
    median = column_quartiles[1]
    q3 = column_quartiles[2]
    low_fence = q1 - IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + IQR_MULTIPLIER * (q3 - q1)
    counts_df = _group_by_column(df, columns).agg(
        count("value").alias("n"),
        count_if(col("value") < low_fence).alias("n_below"),
        count_if(col("value") > high_fence).alias("n_above"),
    )
    return counts_df.select(
        column_name(columns),
        "n",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        low_fence.alias("low_fence"),
        high_fence.alias("high_fence"),
        "n_below",
        "n_above",
    )
