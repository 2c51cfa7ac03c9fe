"""Class weights, class balancing and validation splits.

Rows are selected by their key or its hash, so the selection is deterministic across runs and task
retries, regardless of row order or partitioning.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskframe.functions.arithmetic import flag
from riskframe.operators.quantiles import find_nth_smallest

ClassCounts = Mapping[int, int]


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows of each class present in ``df``. Every label must be 0 or 1."""
    target = col(label)
    totals = df.agg(count(lit(1)), count_if(target == 0), count_if(target == 1))
    n_rows, *counts = totals.collect()[0]
    if sum(counts) != n_rows:
        raise ValueError(
            f"{n_rows - sum(counts)} rows have a {label} other than 0 or 1."
        )
    return {value: n for value, n in enumerate(counts) if n}


def balanced_weights(counts: ClassCounts) -> dict[int, float]:
    """Return weights that give every class the same total weight, with a mean row weight of 1."""
    return {
        value: sum(counts.values()) / (len(counts) * n) for value, n in counts.items()
    }


def positive_weights(counts: ClassCounts) -> dict[int, float]:
    """Return weight 1 for the negative class and negatives / positives for the positive class."""
    return {value: counts.get(0, n) / n for value, n in counts.items()}


def equal_weights(counts: ClassCounts) -> dict[int, float]:
    """Return weight 1 for every class."""
    return dict.fromkeys(counts, 1.0)


def lookup_by_class(label: str, values: Mapping[int, float]) -> Column:
    """Look up each row's class in ``values``."""
    return when(col(label) == 1, values.get(1, 0)).otherwise(values.get(0, 0))


def undersample(df: DataFrame, key: str, label: str, seed: int = 0) -> DataFrame:
    """Keep all minority-class rows and randomly sample exactly as many majority-class rows."""
    counts = count_by_class(df, label)
    if len(set(counts.values())) < 2:
        return df
    minority, majority = sorted(counts, key=counts.get)
    in_majority = col(label) == majority
    is_sampled = _build_exact_sample_filter(
        df.filter(in_majority), key, counts[minority], counts[majority], seed
    )
    return df.filter(~in_majority | is_sampled)


def oversample(df: DataFrame, key: str, label: str, seed: int = 0) -> DataFrame:
    """Duplicate minority-class rows, as evenly as possible, until the classes are the same size.

    ``copy_number`` numbers the copies of each row, starting at 1.
    """
    counts = count_by_class(df, label)
    if len(set(counts.values())) < 2:
        return df.withColumn("copy_number", lit(1))
    minority, majority = sorted(counts, key=counts.get)
    in_minority = col(label) == minority
    base_copies, remainder = divmod(counts[majority], counts[minority])
    has_extra_copy = _build_exact_sample_filter(
        df.filter(in_minority), key, remainder, counts[minority], seed
    )
    n_copies = when(in_minority, base_copies + flag(has_extra_copy)).otherwise(1)
    return df.withColumn("copy_number", explode(sequence(lit(1), n_copies)))


def _build_exact_sample_filter(
    df: DataFrame, key: str, sample_size: int, n_rows: int, seed: int
) -> Column:
    """Build a filter that matches exactly the ``sample_size`` rows with the lowest key hashes."""
    if sample_size == 0:
        return lit(False)
    key_hash = xxhash64(lit(seed), key)
    return key_hash <= find_nth_smallest(
        df.select(key_hash.alias("ticket")), "ticket", sample_size, n_rows
    )


def with_holdout(df: DataFrame, key: str, fraction: float = 0.2) -> DataFrame:
    """Add ``is_holdout``, true for the last ``fraction`` of rows in key order, rounded up.

    Only the largest training key is needed, so the table is neither sorted nor shuffled.
    """
    n_rows = df.count()
    n_training = math.floor(n_rows * (1 - Fraction(str(fraction))))
    if n_training == 0:
        return df.withColumn("is_holdout", lit(True))
    return df.withColumn(
        "is_holdout", col(key) > find_nth_smallest(df, key, n_training, n_rows)
    )


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign a fold from 0 to ``n_folds`` - 1 based only on the hash of the key."""
    return pmod(xxhash64(key), lit(n_folds)).cast("int")
