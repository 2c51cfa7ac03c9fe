"""Strict parsing and validation of CSV lines.

``from_csv`` is lenient: it closes unterminated quotes, pads short lines and parses ``1,000``
or ``1d`` as numbers. Those are exactly the records that must be quarantined, so lines are
validated against the CSV grammar instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from riskframe.functions.missing import CSV_NULL_VALUES, null_if_any

# Possessive quantifiers prevent backtracking, so matching stays linear even on very long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields, keeping quotes; null for a wrong field count or unclosed quote."""
    is_well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{n_fields - 1}}}+\z"
    )
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    fields = when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))
    return when(is_well_formed, fields)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line may have a quoted field that continues on the next line."""
    return line.contains('"') & ~line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null for any of the `CSV_NULL_VALUES`."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return null_if_any(
        when(field.startswith('"'), unquoted).otherwise(field), CSV_NULL_VALUES
    )


def as_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer with no decimal point or exponent; null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_decimal(text: Column) -> Column:
    """Parse a decimal number as a double; null if invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
