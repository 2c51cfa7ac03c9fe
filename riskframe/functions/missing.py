"""Missing-value placeholders and helpers that convert them to SQL NULL."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from riskframe.functions.literals import double_sql

# Sentinel values that the lender's systems store for an unknown day offset or category.
DAY_PLACEHOLDER = 365243
TEXT_PLACEHOLDERS = ("XNA", "XAP")
DAY_PREFIX = "days_"

# Strings that represent null in incoming CSV files.
CSV_NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def null_if_any(value: Column, placeholders: Sequence[str | float]) -> Column:
    """Replace values that exactly match one of ``placeholders`` with null."""
    return when(~value.isin(*placeholders), value)


def finite_sql(value: str, otherwise: str = "NULL") -> str:
    """Build a SQL expression that returns ``value`` if it is finite, else ``otherwise``.

    Spark orders NaN above infinity, so a single comparison rejects NaN, infinity and null.
    """
    return f"IF(abs({value}) <= {double_sql(sys.float_info.max)}, {value}, {otherwise})"
