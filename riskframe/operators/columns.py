"""Helpers for selecting, transforming and unpivoting many columns at once."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, transform
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructField

from riskframe.functions.literals import typed_literal, quoted


def get_columns_of_type(
    df: DataFrame,
    data_type: type[DataType] = DataType,
    prefix: str = "",
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns with the given type and prefix, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and field.name.startswith(prefix)
        and field.name not in exclude
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    return get_columns_of_type(df, StringType)


def get_double_columns(df: DataFrame) -> list[str]:
    return get_columns_of_type(df, DoubleType)


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return get_columns_of_type(df, NumericType, exclude=exclude)


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    if not exprs:
        return df
    existing_exprs = {name: quoted(name) for name in df.columns}
    derived_exprs = {name: f"{expr} AS {quoted(name)}" for name, expr in exprs.items()}
    return df.selectExpr(*(existing_exprs | derived_exprs).values())


def convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to ``columns`` of the same type using a single array transform.

    Repeating a long expression for every column generates a method too large for the JVM to
    JIT-compile, which is many times slower than looping over an array.
    """
    converted_df = df.withColumn(
        "_converted", transform(array(*map(quoted, columns)), convert)
    )
    exprs = {name: f"_converted[{index}]" for index, name in enumerate(columns)}
    return with_sql_columns(converted_df, exprs).drop("_converted")


def group_columns_by_type(schema: Iterable[StructField]) -> dict[DataType, list[str]]:
    """Group a schema's column names by data type."""
    columns_by_type = defaultdict(list)
    for field in schema:
        columns_by_type[field.dataType].append(field.name)
    return columns_by_type


def add_prefix(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Prepend ``prefix`` to every column name except ``key``."""
    return df.toDF(*(name if name == key else prefix + name for name in df.columns))


def pack_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each group of columns with an array column at the position of its leftmost member."""
    array_exprs = {
        member: f"array({', '.join(map(quoted, members))}) AS {quoted(name)}"
        for name, members in column_groups.items()
        for member in members
    }
    return df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, quoted(name)) for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_name(dfs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union named DataFrames, adding a leading ``column`` with each row's source name."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in dfs.items()
    )


def to_cells(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell: the ``keep`` columns, ``column`` and ``value``.

    ``column`` is an index into ``columns``. Grouping by it handles any number of columns with one
    small query plan. An index is cheaper than a name to hash and shuffle, and
    `lookup_by_column_index` uses it to look up per-column constants.
    """
    values_sql = ", ".join(
        f"CAST({quoted(column)} AS {value_type})" for column in columns
    )
    id_columns = [quoted(name) for name in keep]
    # Exploding a prebuilt array stays within codegen regardless of table width. The outer variant
    # avoids building the array a second time just to check whether it is empty.
    packed_df = df.selectExpr(
        *id_columns, f"CAST(array({values_sql}) AS array<{value_type}>) AS _values"
    )
    explode_func = "posexplode_outer" if columns else "posexplode"
    return packed_df.selectExpr(
        *id_columns, f"{explode_func}(_values) AS (column, value)"
    )


def build_column_index_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column`` index, to union with cells so empty columns keep a group."""
    return spark.range(0, len(columns), numPartitions=1).selectExpr("int(id) AS column")


def lookup_by_column_index(values: Sequence, value_type: str) -> Column:
    """Look up the entry of ``values`` at the ``column`` index of a `to_cells` row."""
    return get(typed_literal(list(values), f"array<{value_type}>"), col("column"))


def column_name(columns: Sequence[str]) -> Column:
    """Map the ``column`` index of a `to_cells` row back to its column name."""
    return lookup_by_column_index(columns, "string").alias("column_name")


def summarize_columns(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named SQL aggregates in a single pass, returning one row per ``column_name``.

    All columns must define the same aggregate names. Each gets a row even if ``df`` is empty.
    """
    struct_exprs = [
        "struct(" + ", ".join(f"{expr} AS {name}" for name, expr in aggs.items()) + ")"
        for aggs in aggs_by_column.values()
    ]
    return (
        df.selectExpr(f"array({', '.join(struct_exprs)}) AS summaries")
        .selectExpr("posexplode(summaries) AS (column, summary)")
        .select(column_name(list(aggs_by_column)), "summary.*")
    )
