"""Rule-based aggregation of a multi-level history with arbitrary table schemas.

Numeric columns are averaged. String columns are one-hot encoded and each 0/1 flag is averaged.
Each level's results are joined to the parent level as additional numeric inputs, so the suffixes
accumulate: ``kind_A_mean_mean``. The number of numeric features is fixed by the schema, so they are
shuffled in wide format, one row per key. Flags use long format with zeros omitted, which supports
any cardinality. When cardinality is low, the last level also sums the flags in wide format, so they
join the numeric features without another shuffle.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    repeat,
    try_divide,
    when,
)

from riskframe.functions.literals import quoted
from riskframe.functions.missing import finite_sql
from riskframe.operators.columns import (
    column_name,
    get_numeric_columns,
    get_string_columns,
    to_cells,
    union_all,
)
from riskframe.operators.rollup import MEAN, Statistic

# Above this many flags per string column, wide format would shuffle mostly null columns.
MAX_FLAGS_PER_STRING_COLUMN = 12


@dataclass(frozen=True, eq=False)
class RollupLevel:
    """A table and the ``key`` it is aggregated by.

    ``child_key`` is the unique column referenced by the child level's key. ``overrides`` maps
    this table's numeric columns to the statistics to compute instead of the mean.
    """

    table: DataFrame
    key: str
    child_key: str | None = None
    ignore: Collection[str] = ()
    overrides: Mapping[str, Sequence[Statistic]] = field(default_factory=dict)

    @property
    def used(self) -> DataFrame:
        """The table without its key columns and ignored columns."""
        return self.table.drop(*filter(None, [self.key, self.child_key, *self.ignore]))

    def keyed(self, *columns: str) -> DataFrame:
        """Select ``key``, ``child_key`` and the SQL expressions ``columns``, dropping null keys."""
        child_key = quoted(self.child_key) if self.child_key else "NULL"
        keys = f"{quoted(self.key)} AS key", f"{child_key} AS child_key"
        return self.table.selectExpr(*keys, *columns).filter("key IS NOT NULL")


class _NumericRollup(NamedTuple):
    """Numeric aggregates with one row per ``key``; ``features`` maps feature names to columns.

    ``counters`` names one column per level so far, counting rows where its flags are not null.
    """

    table: DataFrame
    features: dict[str, str]
    counters: list[str]


def _roll_up_numeric_columns(
    level: RollupLevel, level_index: int, child_rollup: _NumericRollup | None
) -> _NumericRollup:
    inputs = [
        (name, f"own_{index}")
        for index, name in enumerate(get_numeric_columns(level.used))
    ]
    counters = [f"n_rows_{level_index}"]
    cast_exprs = (f"double({quoted(name)}) AS {column}" for name, column in inputs)
    rows = level.keyed(f"1 AS {counters[0]}", *cast_exprs)
    if child_rollup is not None:
        rows = rows.join(
            child_rollup.table.withColumnRenamed("key", "child_key"),
            "child_key",
            "left",
        )
        inputs, counters = [
            *inputs,
            *child_rollup.features.items(),
        ], child_rollup.counters + counters

    names, aggregates = [], []
    for name, column in inputs:
        for statistic in level.overrides.get(name, [MEAN]):
            aggregate = statistic.aggregate(expr(f"nanvl({column}, NULL)"))
            names.append(f"{name}_{statistic.name}")
            aggregates.append(
                coalesce(aggregate, lit(statistic.without_values)).cast("double")
            )
    if duplicates := [name for name, n in Counter(names).items() if n > 1]:
        raise ValueError(f"More than one feature is named {duplicates}.")
    features = {name: f"result_{index}" for index, name in enumerate(names)}
    aggregated = rows.groupBy("key").agg(*map(count, counters), *aggregates)
    return _NumericRollup(
        aggregated.toDF("key", *counters, *features.values()), features, counters
    )


def _build_flag_name(level: RollupLevel) -> Column:
    """Build the ``<column>_<value>`` flag name for the level's unpivoted string columns."""
    return concat_ws("_", column_name(get_string_columns(level.used)), "value").alias(
        "flag"
    )


def _union_level_flags(
    level: RollupLevel, level_index: int, child_shares: DataFrame | None
) -> DataFrame:
    """Union this level's flags, each with a ``share`` of 1, with the child level's shares."""
    aliases = {
        name: f"own_{index}"
        for index, name in enumerate(get_string_columns(level.used))
    }
    rows = level.keyed(
        *(f"{quoted(name)} AS {column}" for name, column in aliases.items())
    )
    cells = to_cells(rows, list(aliases.values()), "string", keep=["key"]).dropna(
        subset="value"
    )
    flag = _build_flag_name(level)
    flags = cells.select(
        "key", lit(level_index).alias("origin"), flag, lit(1.0).alias("share")
    )
    if child_shares is not None:
        child_flags = level.keyed().join(
            child_shares.withColumnRenamed("key", "child_key"), "child_key"
        )
        flags = flags.unionByName(child_flags.drop("child_key"))
    return flags


def _roll_up_flags(flags: DataFrame, numeric_rollup: _NumericRollup) -> DataFrame:
    """Compute the ``share`` of each ``flag`` per ``key``; ``origin`` is the flag's source level."""
    totals = flags.groupBy("key", "origin", "flag").agg(F.sum("share").alias("total"))
    row_counts = numeric_rollup.table.select(
        "key", array(*numeric_rollup.counters).alias("n_rows")
    )
    share = "total / n_rows[origin] AS share"
    return totals.join(row_counts, "key").selectExpr("key", "origin", "flag", share)


def _collect_distinct_flags(levels: Sequence[RollupLevel]) -> list[tuple[int, bytes]]:
    """Collect the distinct (origin, flag) pairs, or return an empty list if there are too many.

    Flags are collected as bytes to preserve invalid UTF-8.
    """

    def select_flag_names(level_index: int, level: RollupLevel) -> DataFrame:
        values = (
            to_cells(level.table, get_string_columns(level.used), "string")
            .dropna()
            .distinct()
        )
        return values.select(lit(level_index).alias("origin"), _build_flag_name(level))

    limit = MAX_FLAGS_PER_STRING_COLUMN * sum(
        len(get_string_columns(level.used)) for level in levels
    )
    flags = union_all(
        select_flag_names(level_index, level)
        for level_index, level in enumerate(levels)
    )
    rows = flags.selectExpr("origin", "binary(flag)").take(limit + 1) if limit else []
    return (
        sorted({(origin, bytes(flag)) for origin, flag in rows})
        if len(rows) <= limit
        else []
    )


def _build_feature_name(flag: Column, origin: Column, n_levels: int) -> Column:
    return concat(flag.cast("string"), repeat(lit(f"_{MEAN.name}"), n_levels - origin))


def _combine_with_long_flags(
    numeric_rollup: _NumericRollup, flags: DataFrame
) -> DataFrame:
    """Return all features as (key, name, value) rows. Supports any number of flags."""
    cells = to_cells(
        numeric_rollup.table, list(numeric_rollup.features.values()), keep=["key"]
    )
    numeric_features = cells.select(
        "key", column_name(list(numeric_rollup.features)), expr(finite_sql("value"))
    )
    name = _build_feature_name(col("flag"), col("origin"), len(numeric_rollup.counters))
    return numeric_features.union(
        _roll_up_flags(flags, numeric_rollup).select("key", name, "share")
    )


def _combine_with_wide_flags(
    numeric_rollup: _NumericRollup,
    flags: DataFrame,
    distinct_flags: Sequence[tuple[int, bytes]],
) -> DataFrame:
    """Return the same features as `_combine_with_long_flags`, using one row of sums per key.

    ``distinct_flags`` must include every flag.
    """
    names = [lit(name) for name in numeric_rollup.features]
    sums = []
    shares = {}
    for index, (origin, flag) in enumerate(distinct_flags):
        column = f"flag_{index}"
        matches_flag = (col("origin") == origin) & (
            col("flag") == lit(flag).cast("string")
        )
        names.append(
            _build_feature_name(lit(flag), lit(origin), len(numeric_rollup.counters))
        )
        sums.append(F.sum(when(matches_flag, col("share"))).alias(column))
        shares[column] = try_divide(column, numeric_rollup.counters[origin])
    wide_df = numeric_rollup.table.join(
        flags.groupBy("key").agg(*sums), "key", "left"
    ).withColumns(shares)
    cells = to_cells(
        wide_df, [*numeric_rollup.features.values(), *shares], keep=["key"]
    )
    return cells.select("key", get(array(*names), "column"), expr(finite_sql("value")))


def roll_up_by_rule(*levels: RollupLevel) -> DataFrame:
    """Aggregate ``levels``, lowest first, to ``feature`` and ``value`` rows per top-level key.

    Statistics ignore null and NaN. A parent with no children has null for all child features. Null
    and non-finite results are omitted. Columns that are neither numeric nor string are ignored.
    """
    numeric_rollup = flags = None
    for level_index, level in enumerate(levels):
        child_shares = None if flags is None else _roll_up_flags(flags, numeric_rollup)
        flags = _union_level_flags(level, level_index, child_shares)
        numeric_rollup = _roll_up_numeric_columns(level, level_index, numeric_rollup)
    if distinct_flags := _collect_distinct_flags(levels):
        cells = _combine_with_wide_flags(numeric_rollup, flags, distinct_flags)
    else:
        cells = _combine_with_long_flags(numeric_rollup, flags)
    features = cells.toDF("key", "feature", "value").dropna()
    return features.withColumnRenamed("key", levels[-1].key)
