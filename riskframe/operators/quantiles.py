"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module
uses Floyd-Rivest-style selection instead: bucket a column into slots at sampled split points,
count the rows in each slot, and recurse only into the slots that contain a target rank. At most
`MAX_SORTED_VALUES` values are ever sorted together, and the full column is never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    equal_null,
    explode,
    expr,
    get,
    rand,
    row_number,
    spark_partition_id,
)

from riskframe.functions.literals import double_sql, quoted
from riskframe.functions.missing import finite_sql
from riskframe.operators.columns import (
    lookup_by_column_index,
    summarize_columns,
    to_cells,
    with_sql_columns,
)
from riskframe.operators.ranges import with_bucket
from riskframe.sources.workspace import materialize

MAX_SORTED_VALUES = 50_000
MAX_CUTS_PER_COLUMN = 255
MIN_SPLITS_PER_COLUMN = 7
SPLITS_PER_PASS = 32_768
SAMPLES_PER_SPLIT = 16

# A KLL sketch of this size has a rank error below 0.02%, with 99% confidence.
SKETCH_SIZE = 16_384
SKETCH_MERGE_TASKS = 256

# (column index, 0-based rank within the column)
ColumnRank = tuple[int, int]

# (column index, slot index); see `with_slot`.
ColumnSlot = tuple[int, int]

# (column index, count, minimum, maximum)
ColumnStats = tuple[int, int, float, float]


@dataclass(frozen=True)
class Distribution:
    """The count, minimum, maximum and requested quantiles of a column's finite values."""

    n: int
    minimum: float
    maximum: float
    quantiles: list[float]


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns``, keeping only finite values; see `to_cells`."""
    return to_cells(df, columns, keep=keep).filter(F.abs("value") < math.inf)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Compute the exact quantiles of each column that has finite values.

    The p-quantile of n sorted values lies at position p * (n - 1), interpolated linearly. ``df``
    is scanned several times, so `materialize` it first if it is expensive or non-deterministic.
    """
    column_stats, lookup_ranks = _prepare_rank_lookup(df, columns)
    targets = {
        (column, round_func(p * (n - 1)))
        for column, n, _, _ in column_stats
        for p in probabilities
        for round_func in (math.floor, math.ceil)
    }
    values = lookup_ranks(targets)

    def interpolate(column: int, position: float) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return min(lower + (upper - lower) * (position % 1), upper)

    return {
        columns[column]: Distribution(
            n,
            minimum,
            maximum,
            [interpolate(column, p * (n - 1)) for p in probabilities],
        )
        for column, n, minimum, maximum in column_stats
    }


def find_nth_smallest(df: DataFrame, column: str, rank: int, n_rows: int):
    """Return the value at 1-based ``rank`` in a column without nulls, preserving its type."""
    cells_df = to_cells(df, [column], df.schema[column].dataType.simpleString())
    target = (0, rank - 1)
    return _select_by_rank(cells_df, {0: n_rows}, {target})[target]


def with_slot(cells_df: DataFrame, splits: Sequence[Sequence]) -> DataFrame:
    """Add each value's ``slot``, its bucket among the sorted, distinct ``splits`` of its column.

    Slots increase with the value. Slot 2i + 1 holds only the values equal to split i, which
    isolates heavily repeated values; even slots hold the values between two splits.
    """
    value, bucket = col("value"), col("_bucket")
    column_splits = lookup_by_column_index(
        splits, f"array<{cells_df.schema['value'].dataType.simpleString()}>"
    )
    bucketed_df = with_bucket(
        cells_df, "_bucket", value, column_splits, max(map(len, splits), default=0)
    )
    equals_split = equal_null(get(column_splits, bucket - 1), value).cast("int")
    return bucketed_df.withColumn("slot", 2 * bucket - equals_split).drop("_bucket")


def _prepare_rank_lookup(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[ColumnStats], Callable]:
    """Return stats for the columns with finite values and a function to look up values by rank."""
    n_rows = df.count()
    if columns and n_rows > MAX_SORTED_VALUES:
        return _prepare_batched_rank_lookup(df, columns, n_rows)
    cells_df = unpivot_finite_values(df, columns)
    column_stats = sorted(
        cells_df.groupBy("column")
        .agg(count("value"), F.min("value"), F.max("value"))
        .collect()
    )
    sizes = {column: n for column, n, _, _ in column_stats}
    return column_stats, lambda targets: _select_by_rank(cells_df, sizes, targets)


def _prepare_batched_rank_lookup(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> tuple[list[ColumnStats], Callable]:
    """Prepare a rank lookup that scans a large table in Arrow batches, unpivoting only target slots.

    The UDFs reference nothing in this package, so it need not be installed on executors.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns))
    )
    splits = _sample_splits_from_rows(numeric_df, n_rows)

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [
            np.zeros(2 * len(column_splits) + 1, np.int64) for column_splits in splits
        ]
        minimums = [math.inf] * len(splits)
        maximums = [-math.inf] * len(splits)
        for batch in batches:
            for column, column_splits in enumerate(splits):
                values = batch[column].to_numpy(zero_copy_only=False)
                if len(values := np.sort(values[np.isfinite(values)])):
                    edges = [
                        np.searchsorted(values, column_splits, side)
                        for side in ("left", "right")
                    ]
                    counts[column] += np.diff(
                        np.ravel(edges, "F"), prepend=0, append=len(values)
                    )
                    minimums[column] = min(minimums[column], values[0])
                    maximums[column] = max(maximums[column], values[-1])
        for column, slot_counts in enumerate(counts):
            slots = np.flatnonzero(slot_counts)
            constant_arrays = (
                np.full(len(slots), value)
                for value in (column, minimums[column], maximums[column])
            )
            yield pa.record_batch(
                [*constant_arrays, slots, slot_counts[slots]],
                "column low high slot n".split(),
            )

    partial_counts_df = numeric_df.mapInArrow(
        count_slots, "column bigint, low double, high double, slot bigint, n bigint"
    )
    totals_df = partial_counts_df.groupBy("column", "slot").agg(
        F.sum("n"), F.min("low"), F.max("high")
    )
    counts = [[0] * (2 * len(column_splits) + 1) for column_splits in splits]
    extrema = [[] for _ in splits]
    for column, slot, n, *min_max in totals_df.collect():
        counts[column][slot] = n
        extrema[column] += min_max
    column_stats = [
        (i, sum(counts[i]), min(values), max(values))
        for i, values in enumerate(extrema)
        if values
    ]

    def extract_slots(target_slots: Sequence[ColumnSlot]) -> DataFrame:
        edges = [[-math.inf, *column_splits, math.inf] for column_splits in splits]
        bounds = [
            (column, *edges[column][slot // 2 : slot // 2 + 2])
            for column, slot in target_slots
        ]

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = [
                    array.to_numpy(zero_copy_only=False) for array in batch.columns
                ]
                slot_values = [
                    arrays[i][(lower < arrays[i]) & (arrays[i] < upper)]
                    for i, lower, upper in bounds
                ]
                new_columns = np.repeat(
                    np.arange(len(slot_values), dtype=np.int32),
                    list(map(len, slot_values)),
                )
                yield pa.record_batch(
                    [new_columns, np.concatenate(slot_values)], ["column", "value"]
                )

        return numeric_df.mapInArrow(filter_batches, "column int, value double")

    return column_stats, lambda targets: _select_in_slots(
        targets, splits, counts, extract_slots
    )


def _select_by_rank(
    cells_df: DataFrame, sizes: dict[int, int], targets: set[ColumnRank]
) -> dict[ColumnRank, object]:
    """Return the value at each target rank; ``sizes`` gives the number of cells in each column."""
    if not targets:
        return {}
    if max(sizes.values()) <= MAX_SORTED_VALUES:
        return _select_by_sorting(cells_df, targets)

    splits = _sample_splits(cells_df, sizes)
    slotted_df = with_slot(cells_df, splits)
    counts = [[0] * (2 * len(column_splits) + 1) for column_splits in splits]
    for column, slot, n in slotted_df.groupBy("column", "slot").count().collect():
        counts[column][slot] = n

    def extract_slots(target_slots: Sequence[ColumnSlot]) -> DataFrame:
        slot_mapping = [[[] for _ in slot_counts] for slot_counts in counts]
        for new_column, (column, slot) in enumerate(target_slots):
            slot_mapping[column][slot].append(new_column)
        new_columns = get(
            lookup_by_column_index(slot_mapping, "array<array<int>>"), col("slot")
        )
        return slotted_df.select(explode(new_columns).alias("column"), "value")

    return _select_in_slots(targets, splits, counts, extract_slots)


def _select_in_slots(
    targets: set[ColumnRank],
    splits: Sequence[Sequence],
    counts: Sequence[Sequence[int]],
    extract_slots: Callable[[Sequence[ColumnSlot]], DataFrame],
) -> dict[ColumnRank, object]:
    """Return the value at each target rank, using the per-slot ``counts`` to locate it.

    ``extract_slots`` returns the cells of the given slots, with a new column index for each slot.
    """
    offsets = [list(accumulate(slot_counts, initial=0)) for slot_counts in counts]

    # A rank on a split is resolved. Any other slot with a target becomes a column in the next pass.
    resolved = {}
    target_slots = {}
    remapped_targets = {}
    for column, rank in sorted(targets):
        slot = bisect_right(offsets[column], rank) - 1
        if slot % 2:
            resolved[column, rank] = splits[column][slot // 2]
        else:
            new_column = target_slots.setdefault((column, slot), len(target_slots))
            remapped_targets[column, rank] = (new_column, rank - offsets[column][slot])
    if not target_slots:
        return resolved

    candidates_df = extract_slots(list(target_slots))
    slot_sizes = {
        new_column: counts[column][slot]
        for (column, slot), new_column in target_slots.items()
    }
    if max(slot_sizes.values()) > MAX_SORTED_VALUES:
        candidates_df = materialize(candidates_df)
    values = _select_by_rank(candidates_df, slot_sizes, set(remapped_targets.values()))
    return resolved | {
        target: values[new_target] for target, new_target in remapped_targets.items()
    }


def _get_splits_per_column(n_columns: int) -> int:
    return min(
        max(SPLITS_PER_PASS // n_columns, MIN_SPLITS_PER_COLUMN), MAX_CUTS_PER_COLUMN
    )


def _sample_splits_from_rows(numeric_df: DataFrame, n_rows: int) -> list[list[float]]:
    """Like `_sample_splits`, but sample a few thousand whole rows regardless of table size."""
    sample_size = (
        _get_splits_per_column(len(numeric_df.columns)) + 1
    ) * SAMPLES_PER_SPLIT
    sample = numeric_df.sample(min(1.0, sample_size / n_rows), seed=0).toArrow()
    arrays = (column.to_numpy() for column in sample.columns)
    return [
        np.unique(np.sort(values[np.isfinite(values)])[::SAMPLES_PER_SPLIT]).tolist()
        for values in arrays
    ]


def _sample_splits(cells_df: DataFrame, sizes: dict[int, int]) -> list[list]:
    """Return distinct split points for each column, taken at evenly spaced ranks of a sample."""
    n_splits = _get_splits_per_column(len(sizes))
    sample_size = (n_splits + 1) * SAMPLES_PER_SPLIT
    columns = range(max(sizes) + 1)
    sample_fractions = [sample_size / sizes.get(column, 1) for column in columns]
    sample_df = cells_df.filter(
        rand(seed=0) < lookup_by_column_index(sample_fractions, "double")
    )
    targets = {
        (column, i * min(sample_size, size) // (n_splits + 1))
        for column, size in sizes.items()
        for i in range(1, n_splits + 1)
    }
    splits = [set() for _ in columns]
    for (column, _), value in _select_by_sorting(sample_df, targets).items():
        splits[column].add(value)
    return [sorted(column_splits) for column_splits in splits]


def _select_by_sorting(
    cells_df: DataFrame, targets: set[ColumnRank]
) -> dict[ColumnRank, object]:
    ranks = [[] for _ in range(max(targets)[0] + 1)]
    for column, rank in targets:
        ranks[column].append(rank)
    ranked_df = cells_df.withColumn(
        "rank", row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    )
    selected_df = ranked_df.filter(
        array_contains(lookup_by_column_index(ranks, "array<int>"), col("rank"))
    )
    return {(row["column"], row["rank"]): row["value"] for row in selected_df.collect()}


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate ``quantiles`` in a single pass, with one row and an exact ``n`` per ``column_name``.

    The per-task sketches are merged in two stages, so that no single task has to merge them all.
    ``quantiles`` is null for a column without finite values.
    """
    numeric_df = with_sql_columns(
        df, {name: finite_sql(f"double({quoted(name)})") for name in columns}
    )
    sketch_template = "kll_sketch_agg_double({0}, {1}) AS {0}"
    merge_template = "kll_merge_agg_double({0}, {1})"
    sketches_df = numeric_df.groupBy(spark_partition_id() % SKETCH_MERGE_TASKS).agg(
        *(expr(sketch_template.format(quoted(name), SKETCH_SIZE)) for name in columns)
    )
    merged_df = summarize_columns(
        sketches_df,
        {
            name: {"sketch": merge_template.format(quoted(name), SKETCH_SIZE)}
            for name in columns
        },
    )
    probabilities_sql = ", ".join(map(double_sql, probabilities))
    return merged_df.selectExpr(
        "column_name",
        "coalesce(kll_sketch_get_n_double(sketch), 0) AS n",
        f"CASE WHEN n > 0 THEN kll_sketch_get_quantile_double(sketch, array({probabilities_sql})) END"
        " AS quantiles",
    )
