"""Pairwise Pearson correlations, each computed over the rows where both columns are non-null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from riskframe.functions.literals import typed_literal, create_literal_df, quoted

# Coefficients smaller than this in magnitude are floating-point error and are reported as zero.
VARIANCE_TOLERANCE = 1e-9


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each pair with ``column_a`` < ``column_b``.

    Only rows where both columns are non-null count, and the correlation is null if either column
    is constant on those rows. A single pass keeps running co-moments per pair, which are
    numerically stable under large offsets, and shuffles one row per pair and task.
    """
    names = sorted(columns)
    pairs = [{"a": a, "b": b} for a, b in combinations(range(len(names)), 2)]
    values = array(*(col(quoted(name)).cast("double") for name in names))
    pair_values_df = (
        df.select(values.alias("values"))
        .select("values", inline(typed_literal(pairs, "array<struct<a: int, b: int>>")))
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
    )
    non_null_filter = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in "xy"
    )
    coefficient = (
        "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    )
    correlations_df = pair_values_df.groupBy("a", "b").agg(
        expr("count(x, y) AS n_rows"),
        expr(f"IF({has_variance}, {coefficient}, NULL) AS r"),
    )
    named_pairs = (
        {**pair, "column_a": names[pair["a"]], "column_b": names[pair["b"]]}
        for pair in pairs
    )
    all_pairs_df = create_literal_df(
        df.sparkSession, named_pairs, "a int, b int, column_a string, column_b string"
    )
    return all_pairs_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_rows, 0) AS n_rows",
        f"IF(abs(r) < {VARIANCE_TOLERANCE}, 0D, IF(abs(r) > 1, sign(r), r)) AS correlation",
    )
