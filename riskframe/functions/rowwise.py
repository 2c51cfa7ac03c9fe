"""Row-wise statistics across columns, all of which ignore nulls.

For the row minimum and maximum, use Spark's ``least`` and ``greatest``, which also ignore nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, shiftright, sort_array, try_divide

from riskframe.functions.literals import double_sql, quoted


def _sum_terms(template: str, columns: Sequence[str]) -> Column:
    return expr(" + ".join(template.format(quoted(column)) for column in columns))


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum, or 0 if all values are null."""
    return _sum_terms("coalesce({}, 0)", columns)


def row_count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values in each row."""
    return _sum_terms("int({} IS NOT NULL)", columns)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean, or null if all values are null."""
    return try_divide(row_sum(columns), row_count_non_null(columns))


def row_median(columns: Sequence[str]) -> Column:
    """Return the row-wise median, averaging the middle two for an even count; null if all null."""
    sorted_desc = sort_array(array(*map(quoted, columns)), asc=False)
    n_values = row_count_non_null(columns)
    upper = get(sorted_desc, shiftright(n_values - 1, 1))
    lower = get(sorted_desc, shiftright(n_values, 1))
    return (lower + upper) / 2


def row_count_equal(columns: Sequence[str], value: float) -> Column:
    """Count the columns equal to ``value`` in each row."""
    return _sum_terms(f"int({{}} <=> {double_sql(value)})", columns)
