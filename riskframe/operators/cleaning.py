"""Convert NaNs, infinities and missing-value placeholders to nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from riskframe.functions.literals import quoted
from riskframe.functions.missing import (
    DAY_PLACEHOLDER,
    DAY_PREFIX,
    TEXT_PLACEHOLDERS,
    finite_sql,
    null_if_any,
)
from riskframe.operators.columns import (
    get_columns_of_type,
    get_double_columns,
    get_string_columns,
    with_sql_columns,
)


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaNs with null so that they do not propagate into max and mean aggregates."""
    return with_sql_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in get_double_columns(df)}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return with_sql_columns(
        df, {name: finite_sql(quoted(name)) for name in get_double_columns(df)}
    )


def get_day_offset_columns(df: DataFrame) -> list[str]:
    """Return the names of the day offset columns."""
    return get_columns_of_type(df, NumericType, prefix=DAY_PREFIX)


def nullify_day_placeholders(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace the missing-day placeholder with null in ``columns`` (default: all day offsets)."""
    columns = get_day_offset_columns(df) if columns is None else columns
    nullify_template = "IF({0} = {1}, NULL, {0})"
    return with_sql_columns(
        df,
        {
            name: nullify_template.format(quoted(name), DAY_PLACEHOLDER)
            for name in columns
        },
    )


def nullify_text_placeholders(df: DataFrame) -> DataFrame:
    """Replace the "not available" and "not applicable" codes with null in all string columns."""
    return df.withColumns(
        {
            name: null_if_any(col(quoted(name)), TEXT_PLACEHOLDERS)
            for name in get_string_columns(df)
        }
    )
