"""Data profiling: null counts, distinct counts, column roles and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from riskframe.functions.literals import quoted
from riskframe.functions.missing import DAY_PLACEHOLDER, TEXT_PLACEHOLDERS
from riskframe.operators.cleaning import get_day_offset_columns
from riskframe.operators.columns import (
    build_column_index_df,
    column_name,
    group_columns_by_type,
    get_numeric_columns,
    summarize_columns,
    get_string_columns,
    to_cells,
    union_all,
    with_sql_columns,
)
from riskframe.operators.rollup import most_frequent
from riskframe.operators.sampling import lookup_by_class, count_by_class

MAX_DISCRETE_VALUES = 10

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_placeholder`` and ``null_share`` per column."""
    is_placeholder = dict.fromkeys(df.columns, "false")
    is_placeholder |= {
        name: f"{quoted(name)} = {DAY_PLACEHOLDER}"
        for name in get_day_offset_columns(df)
    }
    is_placeholder |= {
        name: f"{quoted(name)} IN {TEXT_PLACEHOLDERS}"
        for name in get_string_columns(df)
    }
    aggs_by_column = {
        name: {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({quoted(name)})",
            "n_placeholder": f"count_if({condition})",
        }
        for name, condition in is_placeholder.items()
    }
    counts_df = summarize_columns(df, aggs_by_column)
    return counts_df.withColumn("null_share", try_divide("n_null", "n_rows"))


def compute_reconciliation_stats(df: DataFrame) -> DataFrame:
    """Compute per-column counts, min, max and total length to reconcile a copy with its source."""
    numeric_columns = get_numeric_columns(df)
    string_columns = get_string_columns(df)

    def build_aggs(name: str) -> dict[str, str]:
        column = quoted(name)
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "min_value": (
                f"double(min({column}))" if name in numeric_columns else "double(NULL)"
            ),
            "max_value": (
                f"double(max({column}))" if name in numeric_columns else "double(NULL)"
            ),
            "n_chars": (
                f"coalesce(sum(length({column})), 0)"
                if name in string_columns
                else "bigint(NULL)"
            ),
        }

    return summarize_columns(df, {name: build_aggs(name) for name in df.columns})


def approximate_distinct_sql(hash_expr: str) -> str:
    """Return SQL that estimates the number of distinct non-null values of ``hash_expr``."""
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))"


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact ``n_values`` and ``approx_distinct`` per column without shuffling values."""
    aggs_by_column = {
        name: {
            "n_values": f"count({quoted(name)})",
            "approx_distinct": approximate_distinct_sql(quoted(name)),
        }
        for name in df.columns
    }
    hash_template = "IF({0} IS NULL, NULL, xxhash64({0}))"
    hash_exprs = {name: hash_template.format(quoted(name)) for name in df.columns}
    return summarize_columns(with_sql_columns(df, hash_exprs), aggs_by_column)


def compute_value_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column from its value counts.

    Returns the exact ``n_distinct``, ``n_distinct_with_null``, ``is_text``, and either
    ``mode_text`` or ``mode_number`` and ``mean``. Values are partitioned by column and value;
    each data type is scanned and counted separately to avoid casting.
    """
    type_groups = group_columns_by_type(df.schema[name] for name in columns).items()
    return union_all(
        _summarize_values(df, names, data_type.simpleString())
        for data_type, names in type_groups
    )


def _summarize_values(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    counts_df = to_cells(df, columns, value_type).groupBy("column", "value").count()
    by_column = union_all(
        [counts_df, build_column_index_df(df.sparkSession, columns)]
    ).groupBy("column")
    is_text = value_type == "string"
    mode = most_frequent("value", "count")
    null_value = lit(None)
    mean = expr(
        "sum(double(value) * count) / sum(count) FILTER (WHERE value IS NOT NULL)"
    )
    summary_df = by_column.agg(
        count("value").alias("n_distinct"),
        count("count").alias("n_distinct_with_null"),
        lit(is_text).alias("is_text"),
        (mode if is_text else null_value).cast("string").alias("mode_text"),
        (null_value if is_text else mode).cast("double").alias("mode_number"),
        (null_value if is_text else mean).cast("double").alias("mean"),
    )
    return summary_df.select(column_name(columns), *summary_df.columns[1:])


def infer_roles_and_fill_values(
    df: DataFrame, columns: Sequence[str], max_discrete: int = MAX_DISCRETE_VALUES
) -> DataFrame:
    """Infer each column's ``role``, ``n_values`` (distinct, including null) and imputation value.

    String columns are categorical, and numeric columns with at most ``max_discrete`` distinct
    values are discrete; both are imputed with the mode. Other numeric columns are continuous and
    are imputed with the mean.
    """
    is_discrete = col("n_distinct_with_null") <= max_discrete
    numeric_role = when(is_discrete, "discrete").otherwise("continuous")
    role = when(col("is_text"), "categorical").otherwise(numeric_role)
    return compute_value_summaries(df, columns).select(
        "column_name",
        role.alias("role"),
        col("n_distinct_with_null").alias("n_values"),
        col("mode_text").alias("fill_text"),
        when(is_discrete, col("mode_number"))
        .otherwise(col("mean"))
        .alias("fill_number"),
    )


def count_values_by_class(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the row count ``n`` and ``class_share`` per column, ``value`` and class."""
    class_size = lookup_by_class(label, count_by_class(df, label))
    counts_df = (
        to_cells(df, columns, "string", keep=[label])
        .groupBy("column", "value", label)
        .count()
    )
    n = col("count")
    return counts_df.select(
        column_name(columns),
        "value",
        label,
        n.alias("n"),
        (n / class_size).alias("class_share"),
    )


def check_referential_integrity(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report row and key counts, orphans, childless parents and maximum fan-out per child table.

    All key columns are counted in a single aggregation, so no join is needed and hot keys are
    partially aggregated before the shuffle.
    """
    dfs = [parent_df, *child_dfs.values()]
    keys_df = union_all(
        df.select(quoted(key), lit(index).alias("_table"))
        for index, df in enumerate(dfs)
    )
    key_counts_df = keys_df.groupBy(quoted(key)).agg(
        *(expr(f"count_if(_table = {index}) AS n{index}") for index in range(len(dfs)))
    )
    aggs_by_table = {
        name: {
            "n_rows": f"coalesce(sum(n{index}), 0)",
            "n_keys": f"count_if(n{index} > 0)",
            "orphan_rows": f"coalesce(sum(n{index}) FILTER (WHERE n0 = 0), 0)",
            "orphan_keys": f"count_if(n{index} > 0 AND n0 = 0)",
            "childless_parents": f"count_if(n{index} = 0 AND n0 > 0)",
            "max_rows_per_key": f"coalesce(max(n{index}), 0)",
        }
        for index, name in enumerate(child_dfs, start=1)
    }
    report_df = summarize_columns(key_counts_df, aggs_by_table)
    id_columns = [col("column_name").alias("child_table"), lit(key).alias("key_column")]
    return report_df.select(*id_columns, *report_df.columns[1:])
