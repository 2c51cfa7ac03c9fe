"""Range partitioning of a sort order into ranges of roughly equal size.

A window over a whole table, or over a key that holds a third of its rows, runs in a single task.
The ordered operators instead apply their window within each range and carry one summary row from
range to range. The cut points are sampled and can fall within a key, so a hot key is spread
across partitions like any other data.

``repartitionByRange`` resamples its boundaries every time its plan runs. These cut points are
literals in the plan, so every scan of the table and every retried task assigns a row to the same
range. The sample only affects how balanced the ranges are, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    when,
)

from riskframe.functions.literals import quoted, single_row_df

RANGE_COL = "_range"

MIN_ROWS_PER_RANGE = 10_000
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 64


def with_bucket(
    df: DataFrame, name: str, value: Column, cuts: Column, n_cuts: int
) -> DataFrame:
    """Add the bucket index as ``name``: the number of ``cuts`` less than or equal to ``value``.

    ``cuts`` must be sorted and have at most ``n_cuts`` elements. The binary search uses one
    projection per step so that it stays in generated code.
    """
    bucket = col(name)
    df = df.withColumns({"_sought": value, name: lit(0)})
    for power in reversed(range(n_cuts.bit_length())):
        at_or_above_cut = get(cuts, bucket + (2**power - 1)) <= col("_sought")
        df = df.withColumn(name, bucket + when(at_or_above_cut, 2**power).otherwise(0))
    return df.drop("_sought")


def build_sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in ascending order, nulls last."""
    fields = (
        f"isnull({quoted(column)}) AS null_{index}, {quoted(column)} AS value_{index}"
        for index, column in enumerate(order_by)
    )
    return expr(f"struct({', '.join(fields)})")


def ascending(order_by: Sequence[str]) -> list[Column]:
    """Return sort expressions that match `build_sort_key`, for use in sorts and windows."""
    return [asc_nulls_last(quoted(column)) for column in order_by]


@dataclass(frozen=True, eq=False)
class Ranges:
    """``count`` contiguous ranges of a sort order; ``cuts`` holds their boundary sort keys."""

    order_by: Sequence[str]
    cuts: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> "Ranges":
        """Split ``df`` into enough ranges to use all cores and keep each range's sort small."""
        keys = df.select(build_sort_key(order_by).alias("key"))
        n_rows = df.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_by_cores = min(cores, n_rows // MIN_ROWS_PER_RANGE)
        n_by_size = math.ceil(n_rows / ROWS_PER_RANGE)
        count = min(max(n_by_cores, n_by_size, 2), MAX_RANGES)
        cuts_json = _sample_range_bounds(keys, n_rows, count)
        key_type = keys.schema["key"].dataType.simpleString()
        return cls(order_by, from_json(lit(cuts_json), f"array<{key_type}>"), count)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based range index as `RANGE_COL`."""
        return with_bucket(
            df, RANGE_COL, build_sort_key(self.order_by), self.cuts, self.count - 1
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add `RANGE_COL` and shuffle each range into the partition with the same index."""
        return self.assign(df).repartitionById(self.count, RANGE_COL)

    def split_groups(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Filter to groups that contain a cut point; ``by`` must be a prefix of ``order_by``."""
        if not by:
            return df
        cuts_df = single_row_df(df.sparkSession).select(
            explode(self.cuts).alias("_cut")
        )
        join_condition = " AND ".join(
            f"{quoted(column)} <=> _cut.value_{index}"
            for index, column in enumerate(by)
        )
        # Safe to broadcast: there are fewer than MAX_RANGES cut points.
        return df.join(broadcast(cuts_df), expr(join_condition), "left_semi")


def _sample_range_bounds(keys: DataFrame, n_rows: int, count: int) -> str:
    """Return evenly spaced keys from a sorted sample as a JSON array."""
    sample = keys.sample(min(1.0, SAMPLES_PER_RANGE * count / max(n_rows, 1)), seed=0)
    sorted_sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
    key_at_cut = f"cut -> get(keys, int(cut / {count} * size(keys)))"
    bounds_sql = f"transform(sequence(1, {count - 1}), {key_at_cut})"
    return sorted_sample.selectExpr(f"to_json({bounds_sql})").collect()[0][0]
