"""Helpers for joining results back to their source rows while avoiding skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from riskframe.functions.literals import typed_literal, quoted

ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash long, text_hash int"

NUM_SALTS = 64


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Return the non-null `ROW_KEY` columns that identify a document.

    Distinct integer ids never collide. The content hash separates rows with duplicate or null ids.
    """
    hashes = xxhash64(quoted(id_col)), F.hash(*map(quoted, content_cols))
    return [value.alias(name) for value, name in zip(hashes, ROW_KEY)]


def join_results(
    docs: DataFrame, key: Sequence[Column], results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``results``, which must have at most one row per `ROW_KEY`, to ``docs``.

    Uses a shuffle hash join with the narrow results as the build side to avoid sorting the texts.
    """
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    aliases = {
        name: unique_column_name(docs, f"result_{index}")
        for index, name in enumerate(results.columns)
    }
    join_condition = [value == col(aliases[name]) for value, name in zip(key, ROW_KEY)]
    joined_df = docs.join(
        results.toDF(*aliases.values()).hint("shuffle_hash"), join_condition, how
    )
    passthrough_cols = map(quoted, docs.drop(*result_cols).columns)
    return joined_df.select(
        *passthrough_cols, *(col(aliases[name]).alias(name) for name in result_cols)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def lookup_partition_count(
    groups: DataFrame, group_key: Column, count_col: str
) -> Column:
    """Look up the partition count of each row's group by ``group_key``, without a join.

    Only groups with multiple partitions are collected, so there are fewer entries than tasks.
    """
    partition_counts = dict(
        groups.filter(col(count_col) > 1).select(group_key, count_col).collect()
    )
    return coalesce(
        try_element_at(typed_literal(partition_counts, "map<string, long>"), group_key),
        lit(1),
    )


class SaltedGroups:
    """Rows grouped by non-null ``keys`` and salted by ``spread_by``.

    A skew-resistant alternative to a window, which would put each group in one task. `summarize`
    aggregates map-side and records each group's salts in a bitmask. `join` replicates each summary
    to only those salts, so small groups add no overhead and a hot key is split `NUM_SALTS` ways.
    Adaptive query execution can split the partitions further.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._keys = list(keys)
        self._salt = unique_column_name(df, "salt")
        self._rows = df.withColumn(
            self._salt, pmod(F.hash(*map(quoted, spread_by)), NUM_SALTS)
        )

    def summarize(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Return one row per group with its keys, named aggregates and the ``salts`` bitmask."""
        return self._rows.groupBy(*self._keys).agg(
            expr(f"bit_or(shiftleft(1L, {self._salt}))").alias("salts"),
            *(value.alias(name) for name, value in aggregates.items()),
        )

    def join(self, summaries: DataFrame) -> DataFrame:
        """Inner-join each row to its group's row in ``summaries``."""
        salts = expr(
            f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
        )
        salted_summaries = summaries.withColumn(self._salt, explode(salts)).drop(
            "salts"
        )
        return self._rows.join(salted_summaries, [*self._keys, self._salt]).drop(
            self._salt
        )
