"""Order-dependent operators: latest row per key, forward fill, row numbering and top k.

Ordering always comes from explicit columns, never from physical row order. The sort key must be
unique within each group, so end it with an ID as a tiebreaker.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    last,
    max_by,
    row_number,
    struct,
)

from riskframe.functions.literals import typed_literal, quoted
from riskframe.operators.columns import with_sql_columns
from riskframe.operators.ranges import RANGE_COL, Ranges, ascending, build_sort_key


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, treating null as lowest.

    Using an aggregate allows partial aggregation before the shuffle and also works on streams.
    """
    value_columns = [column for column in df.columns if column not in key]
    latest_row = max_by(
        struct(*map(quoted, value_columns)), struct(*map(quoted, order_by))
    )
    key_columns = [quoted(column) for column in key]
    return (
        df.groupBy(*key_columns)
        .agg(latest_row.alias("_latest"))
        .select(*key_columns, "_latest.*")
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value in its group, if any.

    The order is ascending with nulls last. Without ``by``, the whole table is one group. Rows are
    shuffled once, into range partitions; a group that spans several ranges has its last values
    carried across the boundaries. ``df`` is scanned several times, so `materialize` it first if it
    is expensive to compute.
    """
    ranges = Ranges.of(df, [*by, *order_by])
    fill_window = (
        Window.partitionBy(*map(quoted, by), RANGE_COL)
        .orderBy(*ascending(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = ranges.distribute(df).withColumns(
        {
            column: last(quoted(column), ignorenulls=True).over(fill_window)
            for column in columns
        }
    )
    split_groups_df = ranges.assign(ranges.split_groups(df, by))
    carryover_df = _get_preceding_range_values(split_groups_df, columns, order_by, by)
    join_condition = " AND ".join(
        f"{name} <=> _part.{name}" for name in map(quoted, [*by, RANGE_COL])
    )
    # Each range boundary splits at most one group, so fewer than 2 * MAX_RANGES rows are broadcast.
    joined_df = filled_df.join(broadcast(carryover_df), expr(join_condition), "left")
    fill_exprs = {
        name: f"coalesce({quoted(name)}, _before.{quoted(name)})" for name in columns
    }
    return with_sql_columns(joined_df, fill_exprs).drop(RANGE_COL, "_part", "_before")


def _get_preceding_range_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the last non-null values preceding (``_before``) each group and range (``_part``)."""
    group_columns = [quoted(column) for column in by]
    value_columns = [quoted(column) for column in columns]
    last_value_sql = "max_by({0}, _order) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    null_mask = expr(
        " || ".join(f"IF({name} IS NULL, '1', '0')" for name in value_columns)
    )
    sort_key = build_sort_key(order_by).alias("_order")
    keyed_df = df.select(
        *group_columns, RANGE_COL, *value_columns, sort_key, null_mask.alias("_gaps")
    )
    # Only the latest row for each null mask matters. Deduplicating on the mask takes one
    # comparison per row instead of one per cell.
    candidates_df = get_latest_per_key(keyed_df, ["_gaps", *by, RANGE_COL], ["_order"])
    last_values_df = candidates_df.groupBy(*group_columns, RANGE_COL).agg(
        *(expr(last_value_sql.format(name)) for name in value_columns)
    )
    # This window runs over one aggregated row per group and range, not over the input rows.
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_df = last_values_df.withColumns(
        {
            column: last(quoted(column), ignorenulls=True).over(preceding_window)
            for column in columns
        }
    )
    return preceding_df.select(
        struct(*group_columns, RANGE_COL).alias("_part"),
        struct(*value_columns).alias("_before"),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Sort ascending with nulls last and add consecutive row numbers starting at 1.

    The output partitions, and therefore any files written from them, follow the same order.
    """
    ranges = Ranges.of(df, order_by)
    range_sizes = dict(ranges.assign(df).groupBy(RANGE_COL).count().collect())
    offsets = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(ranges.count)), initial=0
    )
    offset = get(typed_literal(list(offsets), "array<bigint>"), col(RANGE_COL))
    local_row_number = row_number().over(
        Window.partitionBy(RANGE_COL).orderBy(*ascending(order_by))
    )
    numbered_df = ranges.distribute(df).withColumn(
        output_column, offset + local_row_number
    )
    return numbered_df.sortWithinPartitions(RANGE_COL, *ascending(order_by)).drop(
        RANGE_COL
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, or of the whole table, with a 1-based ``rank``.

    In both cases Spark keeps only ``k`` rows per group and task before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*map(quoted, by)).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
