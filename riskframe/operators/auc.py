"""Area under the ROC curve: the fraction of (positive, negative) pairs a score ranks correctly.

Pairs are never materialized. Each contiguous score range is summarized by its counts of positives,
negatives and concordant pairs, and adjacent ranges can be merged. Tied scores are merged into
ranges and ranges into a group total, so no single task sorts all of a group's scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, try_divide

from riskframe.operators.columns import build_column_index_df, column_name
from riskframe.operators.quantiles import (
    approximate_quantiles,
    unpivot_finite_values,
    with_slot,
)
from riskframe.operators.ranges import RANGE_COL, Ranges


def auc_by_group(
    df: DataFrame, group_cols: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group. Ties count as half.

    Higher scores indicate label 1. Rows with a null score are skipped, and ``auc`` is null for
    a group that is missing either class.
    """
    scored_df = df.select(*group_cols, score, label).filter(isnotnull(score))
    counts_df = Ranges.of(scored_df, [*group_cols, score]).distribute(
        _aggregate_tied_scores(scored_df, group_cols, score, label)
    )
    return _compute_auc_from_counts(
        _merge_score_ranges(
            _merge_score_ranges(counts_df, [*group_cols, RANGE_COL], score),
            group_cols,
            RANGE_COL,
        ),
        group_cols,
    )


def auc_by_column(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Apply `auc_by_group` to several score columns, returning one row per ``column_name``."""
    unpivoted_df = unpivot_finite_values(df, scores, keep=[label])
    return _fill_missing_score_columns(
        auc_by_group(unpivoted_df, ["column"], "value", label), scores
    )


def compute_auc_by_column(
    df: DataFrame, scores: Sequence[str], label: str
) -> dict[str, float | None]:
    """Collect the exact AUC of each score column into a dict for reporting."""
    return dict(auc_by_column(df, scores, label).select("column_name", "auc").collect())


def approximate_auc_by_column(
    df: DataFrame, scores: Sequence[str], label: str, n_bins: int = 256
) -> DataFrame:
    """Approximate `auc_by_column` to within about 1 / ``n_bins``, shuffling only per-bin counts.

    Scores between adjacent quantiles are treated as tied. A score equal to a quantile gets its own
    bin, so the error bound holds even when the data has many ties.
    """
    quantiles_df = approximate_quantiles(
        df, scores, [i / n_bins for i in range(1, n_bins)]
    )
    bin_edges = {
        row.column_name: sorted(set(row.quantiles or []))
        for row in quantiles_df.collect()
    }
    binned_df = with_slot(
        unpivot_finite_values(df, scores, keep=[label]),
        [bin_edges[name] for name in scores],
    )
    totals_df = _merge_score_ranges(
        _aggregate_tied_scores(binned_df, ["column"], "slot", label), ["column"], "slot"
    )
    return _fill_missing_score_columns(
        _compute_auc_from_counts(totals_df, ["column"]), scores
    )


def _aggregate_tied_scores(
    df: DataFrame, group_cols: Sequence[str], score: str, label: str
) -> DataFrame:
    """Count positives and negatives per distinct score, treating half of tied pairs as concordant."""
    counts_df = df.groupBy(*group_cols, score).agg(
        count_if(col(label) == 1).alias("n_positive"),
        count_if(col(label) == 0).alias("n_negative"),
    )
    return counts_df.withColumn("pairs_won", col("n_positive") / 2 * col("n_negative"))


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge ranges into one row per group. Each positive outranks all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(
        F.sum("n_negative").over(preceding_window).cast("double"), lit(0.0)
    )
    concordant_pairs = col("pairs_won") + col("n_positive") * negatives_below
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_positive", "n_negative", "pairs_won")
    )
    return (
        ranges_df.withColumn("pairs_won", concordant_pairs)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )


def _compute_auc_from_counts(
    totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    auc = try_divide("pairs_won", n_pairs).alias("auc")
    return totals_df.select(*group_cols, "n_positive", "n_negative", auc)


def _fill_missing_score_columns(auc_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Map column indices to names and add a zero-count row for each column that has no scores."""
    return (
        build_column_index_df(auc_df.sparkSession, scores)
        .join(auc_df, "column", "left")
        .select(column_name(scores), "n_positive", "n_negative", "auc")
        .fillna(0, ["n_positive", "n_negative"])
    )
