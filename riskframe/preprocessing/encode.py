"""Ordinal and one-hot encoding for categorical columns of any cardinality.

Values are matched exactly and sorted by code point, or numerically for numeric columns.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    lit,
    nvl,
    pmod,
    posexplode,
    when,
)

from riskframe.functions.literals import typed_literal, create_literal_df, quoted
from riskframe.operators.columns import (
    column_name,
    get_numeric_columns,
    lookup_by_column_index,
    to_cells,
)
from riskframe.operators.joins import look_up
from riskframe.operators.ordered import with_row_number
from riskframe.operators.shares import (
    sparse_to_dense,
    make_sparse_column,
    compute_sparse_means,
)
from riskframe.preprocessing.base import ColumnEstimator, FittedStage
from riskframe.sources.workspace import materialize, resolve_output_folder

# Columns above this cardinality are encoded with a lookup table join instead of an array literal.
MAX_LISTED_CATEGORIES = 256
MAX_SLUG_LENGTH = 32

# Grouping and shuffling one exploded entry (per row and column) costs about this many counters.
MAX_COUNTERS_PER_COLUMN = 12

_CATEGORY_ORDER = ["column", "number", "value"]


def _get_distinct_categories(
    df: DataFrame, columns: Sequence[str], ignore: Sequence[str]
) -> DataFrame:
    """Return each column's distinct non-null values as strings, plus ``number`` if numeric."""
    numeric_columns = get_numeric_columns(df)
    is_numeric = lookup_by_column_index(
        [column in numeric_columns for column in columns], "boolean"
    )
    value = col("value")
    categories = (
        to_cells(df, columns, "string").distinct().dropna().filter(~value.isin(*ignore))
    )
    return categories.withColumn("number", when(is_numeric, value.try_cast("double")))


def _collect_categories(
    categories: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[str]] | None:
    """Collect each column's sorted categories, or return None if the total exceeds ``limit``."""
    rows = categories.orderBy(_CATEGORY_ORDER).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    vocabularies = {column: [] for column in columns}
    for row in rows:
        vocabularies[columns[row.column]].append(row.value)
    return vocabularies


def _get_category_index(categories: Sequence[str], column: str) -> Column:
    """Return the value's 1-based index in ``categories``: 0 if not found, null for null input."""
    string_value = col(quoted(column)).cast("string")
    return array_position(typed_literal(categories, "array<string>"), string_value)


class CategoryEncoder(ColumnEstimator):
    """Encodes a column's k distinct values as the integers 0 to k - 1.

    Nulls, values in ``ignore`` and values unseen in training all map to k. Columns with up to
    ``max_listed`` categories use an array literal lookup. Larger vocabularies are indexed in
    Spark, stored in a lookup table and joined, so there is no limit on cardinality.
    """

    def __init__(
        self,
        columns: Sequence[str],
        ignore: Sequence[str] = (),
        max_listed: int = MAX_LISTED_CATEGORIES,
    ):
        super().__init__(columns)
        self.ignore = ignore
        self.max_listed = max_listed

    def _fit(self, dataset: DataFrame) -> "CategoryCodes":
        categories = _get_distinct_categories(dataset, self.columns, self.ignore)
        vocabularies = _collect_categories(
            categories, self.columns, self.max_listed * len(self.columns)
        )
        if vocabularies is None or any(
            len(values) > self.max_listed for values in vocabularies.values()
        ):
            return self._fit_with_table(materialize(categories))
        sizes = {column: len(values) for column, values in vocabularies.items()}
        return CategoryCodes(sizes=sizes, listed=vocabularies, table=None)

    def _fit_with_table(self, categories: DataFrame) -> "CategoryCodes":
        counts = dict(categories.groupBy("column").count().collect())
        sizes = {
            column: counts.get(index, 0) for index, column in enumerate(self.columns)
        }
        stored_sizes = [
            size if size > self.max_listed else 0 for size in sizes.values()
        ]
        is_stored = lookup_by_column_index(stored_sizes, "bigint") > 0
        collected = _collect_categories(
            categories.filter(~is_stored),
            self.columns,
            self.max_listed * len(self.columns),
        )
        vocabularies = {
            column: collected[column]
            for column in sizes
            if sizes[column] <= self.max_listed
        }

        table_path = (
            resolve_output_folder(categories.sparkSession)
            if any(stored_sizes)
            else None
        )
        if table_path:
            indexed_df = with_row_number(categories.filter(is_stored), _CATEGORY_ORDER)
            offset = lookup_by_column_index(
                list(accumulate(stored_sizes, initial=1)), "bigint"
            )
            code = (col("position") - offset).cast("int").alias("code")
            indexed_df.select(column_name(self.columns), "value", code).write.parquet(
                table_path
            )
        return CategoryCodes(sizes=sizes, listed=vocabularies, table=table_path)


class CategoryCodes(FittedStage):
    """Replaces each fitted column with its non-null integer codes."""

    @property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each column, which is also its code for null and unknown values."""
        return self.learned["sizes"]

    @property
    def keeps_table(self) -> bool:
        return self.learned["table"] is not None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df, code_exprs = dataset, {}
        for column_index, (column, size) in enumerate(self.sizes.items()):
            if column in self.learned["listed"]:
                category_index = _get_category_index(
                    self.learned["listed"][column], column
                )
                code = pmod(category_index - 1, lit(size + 1)).cast("int")
            else:
                joined_df = self._join_codes(joined_df, column, f"_code_{column_index}")
                code = col(f"_code_{column_index}")
            code_exprs[column] = nvl(code, lit(size))
        return joined_df.withColumns(code_exprs).select(*map(quoted, dataset.columns))

    def _join_codes(self, df: DataFrame, column: str, name: str) -> DataFrame:
        lookup_df = df.sparkSession.read.parquet(self.learned["table"])
        codes_df = lookup_df.filter(col("column_name") == column).select(
            "value", "code"
        )
        keyed_df = df.withColumn("_category", col(quoted(column)).cast("string"))
        return look_up(
            keyed_df, codes_df.toDF("_category", name), "_category", "left"
        ).drop("_category")

    def write(self) -> "_CodesWriter":
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> "_CodesReader":
        return _CodesReader(cls)


class _CodesWriter(DefaultParamsWriter):
    """Copies the lookup table, if any, so that the saved stage is self-contained."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if table_path := self.instance.learned["table"]:
            self.sparkSession.read.parquet(table_path).write.parquet(f"{path}/codes")


class _CodesReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryCodes:
        stage = super().load(path)
        if stage.keeps_table:
            stage.learned["table"] = f"{path}/codes"
        return stage


class OneHotEncoder(CategoryEncoder):
    """One-hot encodes every column without dropping a reference level.

    The output is one sparse column called ``name``, so row size does not grow with cardinality.
    """

    def __init__(
        self,
        columns: Sequence[str],
        name: str = "flags",
        max_listed: int = MAX_LISTED_CATEGORIES,
    ):
        super().__init__(columns, max_listed=max_listed)
        self.name = name

    def _fit(self, dataset: DataFrame) -> "OneHotFlags":
        return OneHotFlags(**super()._fit(dataset).learned, name=self.name)


class OneHotFlags(CategoryCodes):
    """Replaces the fitted columns with one-hot flags. Null and unseen values encode as zeros."""

    @property
    def name(self) -> str:
        return self.learned["name"]

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @property
    def _first_positions(self) -> dict[str, int]:
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entry_template = (
            "IF({0} < {1}, array(struct({0} + {2} AS position, 1D AS value)), array())"
        )
        entries = [
            entry_template.format(quoted(column), self.sizes[column], offset)
            for column, offset in self._first_positions.items()
        ]
        flags = expr(f"concat({', '.join(entries or ['array()'])})")
        typed_flags = flags.cast("array<struct<position: int, value: double>>")
        passthrough_columns = map(quoted, dataset.drop(*self.sizes).columns)
        return (
            super()
            ._transform(dataset)
            .select(
                *passthrough_columns,
                make_sparse_column(typed_flags, self.name, self.width),
            )
        )

    def shares(self, df: DataFrame, key: str) -> DataFrame:
        """Return the fraction of each key's rows in each category, as a sparse column."""
        input_df = df.select(key, *map(quoted, self.sizes))
        n_columns = len(self.sizes)
        if n_columns > 1 and 0 < self.width <= MAX_COUNTERS_PER_COLUMN * n_columns:
            return self._counted_shares(input_df, key)
        return compute_sparse_means(self.transform(input_df), key, self.name)

    def _counted_shares(self, df: DataFrame, key: str) -> DataFrame:
        """Compute shares with one counter per category, to avoid exploding each row by column."""
        count_exprs = [
            expr(f"sum(int({quoted(column)} = {code})) AS _n{offset + code}")
            for column, offset in self._first_positions.items()
            for code in range(self.sizes[column])
        ]
        encoded_df = super()._transform(df.filter(isnotnull(quoted(key))))
        counts = encoded_df.groupBy(quoted(key)).agg(
            expr("count(*) AS _n_rows"), *count_exprs
        )
        entry_template = (
            "IF(_n{0} > 0, struct({0} AS position, _n{0} / _n_rows AS value), NULL)"
        )
        entries = expr(
            f"array_compact(array({', '.join(map(entry_template.format, range(self.width)))}))"
        )
        return counts.select(
            quoted(key), make_sparse_column(entries, self.name, self.width)
        )

    def categories(self, spark: SparkSession) -> DataFrame:
        """Return the mapping from each ``position`` to its ``column_name`` and ``value``."""
        inline_rows = (
            {"column_name": column, "value": value, "code": code}
            for column, values in self.learned["listed"].items()
            for code, value in enumerate(values)
        )
        codes_df = create_literal_df(
            spark, inline_rows, "column_name string, value string, code int"
        )
        if self.keeps_table:
            codes_df = codes_df.unionByName(spark.read.parquet(self.learned["table"]))
        offset = typed_literal(self._first_positions, "map<string, int>")[
            col("column_name")
        ]
        return codes_df.select(
            (offset + col("code")).alias("position"), "column_name", "value"
        )

    def as_rows(self, shares: DataFrame, key: str, value_name: str) -> DataFrame:
        """Explode shares into one row per key and category (``value_name``), including zeros."""
        exploded_df = shares.select(
            key,
            posexplode(sparse_to_dense(self.name, self.width)).alias(
                "position", "share"
            ),
        )
        categories = self.categories(shares.sparkSession)
        # Safe to broadcast without a lookup table: at most `MAX_LISTED_CATEGORIES` rows per column.
        joined_df = exploded_df.join(
            categories if self.keeps_table else broadcast(categories), "position"
        )
        return joined_df.select(key, col("value").alias(value_name), "share")


def expand_category_columns(
    df: DataFrame, encoders: Mapping[str, OneHotFlags]
) -> DataFrame:
    """Expand the sparse flag or share columns named in ``encoders`` into one column per category.

    Any prefix before the encoder's name is carried over to the expanded columns. A single
    projection is used because each transformation over thousands of columns is slow to plan.
    """
    select_exprs = [quoted(name) for name in df.columns if name not in encoders]
    for name, encoder in encoders.items():
        prefix = name.removesuffix(encoder.name)
        select_exprs += (
            f"{quoted(name)}[{position}] AS {quoted(prefix + _build_flag_name(column, position, value))}"
            for position, column, value in sorted(
                encoder.categories(df.sparkSession).collect()
            )
        )
    dense_columns = {
        name: sparse_to_dense(name, encoder.width) for name, encoder in encoders.items()
    }
    return df.withColumns(dense_columns).selectExpr(*select_exprs)


def _build_flag_name(column: str, position: int, value: str) -> str:
    """Build a portable column name. The position disambiguates values with the same slug."""
    slug = re.sub("[^a-z0-9]+", "_", value.lower())[:MAX_SLUG_LENGTH]
    return f"{column}__{position}_{slug}"


def build_one_hot_entries(df: DataFrame, key: str, encoder: CategoryCodes) -> DataFrame:
    """Return the nonzero one-hot entries, with one row per key and column that has a known value.

    ``position`` indexes the categories across all columns, and ``width`` is their total count.
    """
    columns = list(encoder.sizes)
    sizes = list(encoder.sizes.values())
    string_values = array(*(col(quoted(column)).cast("string") for column in columns))
    encoded_df = encoder.transform(
        df.select(key, *map(quoted, columns), string_values.alias("_texts"))
    )
    unpivoted_df = to_cells(encoded_df, columns, "int", keep=[key, "_texts"])
    offset = lookup_by_column_index(list(accumulate(sizes, initial=0)), "int")
    return unpivoted_df.filter(
        col("value") < lookup_by_column_index(sizes, "int")
    ).select(
        key,
        column_name(columns),
        concat_ws("_", column_name(columns), get("_texts", "column")).alias("feature"),
        (offset + col("value")).alias("position"),
        lit(sum(sizes)).alias("width"),
    )
