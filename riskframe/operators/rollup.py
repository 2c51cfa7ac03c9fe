"""Aggregation of a history table to one row per key.

A feature is a statistic of a column over a subset of the key's rows. Regardless of how many
lookback windows and segments the features use, they are computed in a single conditional
aggregation: one scan and one shuffle of partial aggregates. A hot key therefore shuffles one row
per task, like any other key.

    recent = lookback_subset("d90_", "days_paid", 90)
    roll_up(
        payments,
        "customer",
        [row_count_feature("n"), *define_features(["amount"], [MEAN, MAX], recent)],
    )
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    min_by,
    mode,
    negative,
    struct,
    var_samp,
    when,
)

from riskframe.functions.literals import quoted
from riskframe.operators.cleaning import nullify_non_finite
from riskframe.operators.columns import group_columns_by_type, to_cells


@dataclass(frozen=True)
class Statistic:
    """A named aggregate function. ``without_values`` is its result when all inputs are null."""

    name: str
    aggregate: Callable[[Column], Column]
    without_values: int | None = None


MIN = Statistic("min", F.min)
MAX = Statistic("max", F.max)
MEAN = Statistic("mean", avg)
SUM = Statistic("sum", F.sum, without_values=0)
VAR = Statistic("var", var_samp)
COUNT = Statistic("count", count)
SIZE = Statistic("size", count)
NUNIQUE = Statistic("nunique", count_distinct)
# `roll_up` computes the same result with a two-stage aggregation; see `_compute_modes`.
MODE = Statistic("mode", lambda value: mode(value, deterministic=True))

_NULL_ON_EMPTY_STATISTICS = (MIN, MAX, MEAN, VAR, MODE)
MAX_COUNTED_CODES = 32


def mode_of_codes(n_codes: int) -> Statistic:
    """Return a mode statistic for codes 0 to ``n_codes`` - 1; ties go to the smallest code.

    Low-cardinality codes are counted with conditional sums in the main aggregation, which avoids
    the extra shuffle that `MODE` needs.
    """
    if n_codes > MAX_COUNTED_CODES:
        return MODE

    def most_frequent_code(code: Column) -> Column:
        # If every code is null, the sums are null and so is the mode.
        counts = array(
            *(F.sum((code == candidate).cast("long")) for candidate in range(n_codes))
        )
        return (array_position(counts, array_max(counts)) - 1).cast("int")

    return Statistic(MODE.name, most_frequent_code)


@dataclass(frozen=True, eq=False)
class Subset:
    """A row filter (``condition``) and the name prefix for features computed over those rows."""

    prefix: str = ""
    condition: Column | None = None


ALL_ROWS = Subset()


def lookback_subset(prefix: str, offset_column: str, length: int) -> Subset:
    """Define the subset of rows within a lookback of ``length``. Past offsets are negative."""
    return Subset(prefix, col(quoted(offset_column)) >= -length)


def segment_subset(prefix: str, column: str, *values: str) -> Subset:
    """Define the subset of rows whose ``column`` exactly matches one of ``values``."""
    return Subset(prefix, col(quoted(column)).isin(*values))


@dataclass(frozen=True)
class Feature:
    """One output column of a rollup. `SIZE` counts rows and does not need a ``column``."""

    name: str
    column: str | None
    statistic: Statistic
    subset: Subset = ALL_ROWS


def define_features(
    columns: Iterable[str], statistics: Sequence[Statistic], *subsets: Subset
) -> list[Feature]:
    """Define a ``<prefix><column>_<statistic>`` feature per subset, column and statistic."""
    columns = list(columns)
    return [
        Feature(f"{subset.prefix}{column}_{statistic.name}", column, statistic, subset)
        for subset in subsets or [ALL_ROWS]
        for column in columns
        for statistic in statistics
    ]


def define_features_with_overrides(
    columns: Iterable[str],
    default: Sequence[Statistic],
    overrides: Mapping[str, Sequence[Statistic]],
    subset: Subset = ALL_ROWS,
) -> list[Feature]:
    """Define features for the ``overrides`` columns first, then the rest with ``default``."""
    column_stats = {
        **overrides,
        **{column: default for column in columns if column not in overrides},
    }
    return [
        feature
        for column in column_stats
        for feature in define_features([column], column_stats[column], subset)
    ]


def row_count_feature(name: str, subset: Subset = ALL_ROWS) -> Feature:
    """Define a feature that counts rows, including nulls and duplicates."""
    return Feature(name, None, SIZE, subset)


def roll_up(history: DataFrame, key: str, features: Sequence[Feature]) -> DataFrame:
    """Aggregate ``history`` to one row per non-null key, with the features in the given order.

    Statistics ignore nulls. If a key has no rows in a subset, all of that subset's features are
    null, including sums and counts. Infinite inputs are included; non-finite results become null.
    """
    if duplicates := [
        name for name, n in Counter(f.name for f in features).items() if n > 1
    ]:
        raise ValueError(f"More than one feature is named {duplicates}.")
    subsets = dict.fromkeys(
        f.subset for f in features if f.subset.condition is not None
    )
    indicators = {subset: f"_in_subset_{index}" for index, subset in enumerate(subsets)}
    rows = history.filter(isnotnull(quoted(key))).withColumns(
        {indicator: subset.condition for subset, indicator in indicators.items()}
    )

    def mask_to_subset(feature: Feature, value: str) -> str:
        indicator = indicators.get(feature.subset)
        return f"IF({indicator}, {value}, NULL)" if indicator else value

    def build_input_column(feature: Feature) -> Column:
        value = "1" if feature.statistic is SIZE else quoted(feature.column)
        return expr(mask_to_subset(feature, value))

    def build_output_sql(feature: Feature) -> str:
        name = quoted(feature.name)
        default = feature.statistic.without_values
        if feature.statistic in _NULL_ON_EMPTY_STATISTICS:
            return name
        result = name if default is None else f"coalesce({name}, {default})"
        return f"{mask_to_subset(feature, result)} AS {name}"

    # After aggregation, each indicator column shows whether the key has any rows in that subset.
    aggregates = {
        indicator: bool_or(indicator) for indicator in indicators.values()
    } | {
        f.name: f.statistic.aggregate(build_input_column(f))
        for f in features
        if f.statistic is not MODE
    }
    aggregated = rows.groupBy(quoted(key)).agg(count(lit(1)), *aggregates.values())
    aggregated = aggregated.toDF(key, "_n_rows", *aggregates)
    mode_columns = (
        build_input_column(f).alias(f.name) for f in features if f.statistic is MODE
    )
    mode_inputs = rows.select(quoted(key), *mode_columns)
    for dtype, names in group_columns_by_type(mode_inputs.drop(key).schema).items():
        aggregated = aggregated.join(
            _compute_modes(mode_inputs, key, names, dtype.simpleString()), key, "left"
        )
    return nullify_non_finite(
        aggregated.selectExpr(quoted(key), *map(build_output_sql, features))
    )


def most_frequent(value: str, frequency: str) -> Column:
    """Aggregate value counts to the most frequent non-null value; ties go to the smallest."""
    return min_by(value, when(isnotnull(value), struct(negative(frequency), value)))


def _compute_modes(
    df: DataFrame, key: str, columns: Sequence[str], dtype: str
) -> DataFrame:
    """Compute per-key modes in two stages, as Spark's ``mode`` buffers all of a key's values.

    All ``columns`` must have the same type and are counted in a single pass.
    """
    cells = to_cells(df, columns, dtype, keep=[key])
    counts = cells.groupBy(quoted(key), "column", "value").agg(
        count(lit(1)).alias("_n")
    )
    top_values = counts.groupBy(quoted(key), "column").agg(
        most_frequent("value", "_n").alias("value")
    )
    pivot_template = "max(IF(column = {}, value, NULL)) AS {}"
    modes = (
        expr(pivot_template.format(index, quoted(name)))
        for index, name in enumerate(columns)
    )
    return top_values.groupBy(quoted(key)).agg(*modes)
