"""Joins between a parent table with one row per key and its child tables."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from riskframe.functions.literals import quoted

# A key is hot if it exceeds this fraction of all rows, or the target number of rows per task.
HOT_KEY_MIN_FRACTION = 0.005
ROWS_PER_TASK = 10_000_000
SAMPLES_PER_HOT_KEY = 500


def left_join_all(spine_df: DataFrame, key: str, *dfs: DataFrame) -> DataFrame:
    """Left join ``dfs``, each with one row per key, onto the spine; unmatched keys get nulls."""
    return reduce(lambda left, right: left.join(right, key, "left"), dfs, spine_df)


def replace_columns(target_df: DataFrame, update_df: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``update_df`` to ``target_df``, overwriting any with the same name.

    The target's keys and column order are preserved. A key missing from the update gets null
    rather than its previous value.
    """
    base_df = target_df.drop(*(column for column in update_df.columns if column != key))
    column_order = dict.fromkeys([*target_df.columns, *update_df.columns])
    return left_join_all(base_df, key, update_df).select(*map(quoted, column_order))


def find_hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Return the hot keys and their row counts, estimated from a sample.

    There are at most 1 / `HOT_KEY_MIN_FRACTION` of them, or one per ``rows_per_task`` rows.
    """
    keys_df = df.select(quoted(key))
    threshold = max(min(HOT_KEY_MIN_FRACTION * keys_df.count(), rows_per_task), 1)
    sample_fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    estimated_count = (count(lit(1)) / sample_fraction).alias("_size")
    key_counts_df = (
        keys_df.sample(sample_fraction, seed=0)
        .groupBy(quoted(key))
        .agg(estimated_count)
    )
    return dict(key_counts_df.filter(col("_size") > threshold).collect())


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, salting hot keys to mitigate skew.

    The salt is a hash of the row's content and input partition ID, so it spreads even identical
    rows and is deterministic across task retries. Only the lookup rows of hot keys are replicated
    for every salt. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    hot_keys = {} if df.isStreaming else find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_salts = max(4 * parallelism, math.ceil(max(hot_keys.values()) / ROWS_PER_TASK))
    # Salt null keys too: they never match, but a left join would shuffle them all to one task.
    is_hot = isnull(quoted(key)) | col(quoted(key)).isin(*hot_keys)
    salts_per_key = when(is_hot, n_salts).otherwise(1)
    row_hash = F.hash(spark_partition_id(), *map(quoted, df.columns))
    salted_df = df.withColumn("_salt", pmod(row_hash, salts_per_key))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_history_to_spine(
    history_df: DataFrame, spine_df: DataFrame, key: str
) -> DataFrame:
    """Right join the history to the spine; a key without history gets one null-padded row.

    This runs as an inner join plus an anti join because an outer join cannot split skewed
    partitions on its null-padded side, which is the side with the hot keys.
    """
    unmatched_df = spine_df.join(
        history_df.select(quoted(key)).distinct(), key, "left_anti"
    )
    joined_df = look_up(history_df, spine_df, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return joined_df.select(
        *map(quoted, dict.fromkeys([*history_df.columns, *spine_df.columns]))
    )
