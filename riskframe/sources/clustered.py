"""Parquet tables clustered by an integer key, so that key lookups read only a few pages.

Parquet stores min/max statistics for every page. In a table sorted by key, a pushed-down range
filter can therefore skip every page that cannot contain a requested key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import broadcast, expr

from riskframe.functions.literals import quoted

ROWS_PER_PAGE = 1_000
MAX_LISTED_KEYS = 100_000
MAX_KEY_RANGES = 128


def make_clustered_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that range-partitions and sorts by ``key``, using small Parquet pages."""
    sorted_df = df.repartitionByRange(quoted(key)).sortWithinPartitions(quoted(key))
    return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def rows_for_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in ``batch``. Evaluates ``batch`` twice.

    Up to `MAX_LISTED_KEYS` keys are pushed down as a range filter and broadcast. Larger key sets
    fall back to a plain semi join.
    """
    keys_df = batch.select(quoted(key)).dropna().distinct()
    sorted_keys = (
        keys_df.orderBy(quoted(key)).limit(MAX_LISTED_KEYS + 1).toArrow()[0].to_pylist()
    )
    if len(sorted_keys) > MAX_LISTED_KEYS:
        return table.join(keys_df, key, "left_semi")
    pruned_df = table.filter(
        _build_range_filter(key, compute_covering_ranges(sorted_keys))
    )
    return pruned_df.join(broadcast(keys_df), key, "left_semi")


def compute_covering_ranges(
    keys: Sequence[int], most: int = MAX_KEY_RANGES
) -> list[tuple[int, int]]:
    """Cover the sorted ``keys`` with up to ``most`` ranges, splitting at the widest gaps."""
    gaps = [
        (next_key - prev_key, index)
        for index, (prev_key, next_key) in enumerate(zip(keys, keys[1:]), 1)
    ]
    # Gaps narrower than a page's row count rarely allow a page to be skipped.
    widest_gaps = sorted((gap for gap in gaps if gap[0] > ROWS_PER_PAGE), reverse=True)[
        : most - 1
    ]
    boundaries = [0, *sorted(index for _, index in widest_gaps), len(keys)]
    return [
        (keys[start], keys[stop - 1])
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    ]


def _build_range_filter(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    predicates = (
        f"{quoted(key)} >= {low} AND {quoted(key)} <= {high}" for low, high in ranges
    )
    return expr(" OR ".join(["false", *predicates]))
