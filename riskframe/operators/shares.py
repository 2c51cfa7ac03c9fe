"""Per-key category shares (the fraction of rows in each category), at any cardinality.

A *sparse column* represents many numeric columns whose values are mostly 0. It stores each row's
nonzero values with their positions, in position order. Null means that all the columns are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
)

from riskframe.functions.literals import quoted
from riskframe.operators.columns import column_name, to_cells, with_sql_columns

WIDTH_METADATA_KEY = "width"
ROW_COUNT_POSITION = -1


def compute_category_shares(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``share`` of each observed combination of key, ``column_name`` and ``value``.

    Null values count toward the denominator only. Zero shares are omitted, so this long format
    needs no category vocabulary and supports any cardinality.
    """
    counts = (
        to_cells(df, columns, "string", keep=[key])
        .filter(isnotnull("value"))
        .groupBy(quoted(key), "column", "value")
        .agg(count(lit(1)).alias("_in_category"))
    )
    totals = df.groupBy(quoted(key)).agg(count(lit(1)).alias("_in_all"))
    share = try_divide("_in_category", "_in_all").alias("share")
    return counts.join(totals, key).select(
        quoted(key), column_name(columns), "value", share
    )


def make_sparse_column(entries: Column, name: str, width: int) -> Column:
    """Alias an array of (``position``, ``value``) structs and store its dense width as metadata."""
    return entries.alias(name, metadata={WIDTH_METADATA_KEY: width})


def get_sparse_widths(df: DataFrame) -> dict[str, int]:
    """Return the width of each sparse column in ``df``, keyed by column name."""
    return {
        field.name: field.metadata[WIDTH_METADATA_KEY]
        for field in df.schema
        if WIDTH_METADATA_KEY in field.metadata
    }


def explode_sparse_entries(
    df: DataFrame, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a sparse column's entries, adding a 1 at `ROW_COUNT_POSITION` per non-null row."""
    row_count_entry = f"array(struct({ROW_COUNT_POSITION} AS position, 1D AS value))"
    return df.selectExpr(
        *map(quoted, keep), f"inline(concat({row_count_entry}, {quoted(name)}))"
    )


def compute_sparse_means(df: DataFrame, key: str, name: str) -> DataFrame:
    """Compute the per-key mean of a sparse column, ignoring rows where it is null.

    The cost scales with the number of entries, not the width.
    """
    entries = explode_sparse_entries(
        df.filter(isnotnull(quoted(key))), name, keep=[key]
    )
    totals = entries.groupBy(quoted(key), "position").agg(F.sum("value").alias("value"))
    totals_by_key = totals.groupBy(quoted(key)).agg(
        sort_array(collect_list(struct("position", "value"))).alias("_totals")
    )
    mean_lambda = "total -> struct(total.position AS position, total.value / _totals[0].value AS value)"
    means = expr(f"transform(slice(_totals, 2, size(_totals)), {mean_lambda})")
    return totals_by_key.select(
        quoted(key), make_sparse_column(means, name, get_sparse_widths(df)[name])
    )


def sparse_to_dense(name: str, width: int) -> Column:
    """Convert a sparse column to a dense array, filling in the zeros."""
    entries = quoted(name)
    n_zeros = f"own.position - coalesce(get({entries}, index - 1).position, -1) - 1"
    padded_entry = f"concat(array_repeat(0D, {n_zeros}), array(own.value))"
    padded_entries = f"transform({entries}, (own, index) -> {padded_entry})"
    return expr(
        f"slice(concat(flatten({padded_entries}), array_repeat(0D, {width})), 1, {width})"
    )


def extract_sparse_positions(
    df: DataFrame, name: str, columns: Mapping[int, str]
) -> DataFrame:
    """Extract a few sparse values as regular columns; ``columns`` maps positions to names."""
    lookup_template = "get(_entries, int(array_position(_positions, {})) - 1).value"
    value_template = f"IF(_entries IS NULL, NULL, coalesce({lookup_template}, 0D))"
    with_positions = with_sql_columns(
        df, {"_entries": quoted(name), "_positions": f"{quoted(name)}.position"}
    )
    expressions = {
        column: value_template.format(position) for position, column in columns.items()
    }
    return with_sql_columns(with_positions, expressions).drop("_entries", "_positions")
