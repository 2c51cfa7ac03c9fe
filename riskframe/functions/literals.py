"""Helpers for identifiers and literals in Spark expressions.

Every ``Column`` operation is a call into the JVM, which adds up to seconds on a table with
hundreds of columns. Steps that apply one formula to every column therefore build it as a SQL
string, and lookup tables are passed as a single JSON literal.
"""

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a ``data_type`` literal, parsed once at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting constants."""
    return spark.range(0, 1, numPartitions=1)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values or metrics without starting Python workers."""
    records = typed_literal(list(rows), f"array<struct<{schema}>>")
    return single_row_df(spark).select(inline(records))
