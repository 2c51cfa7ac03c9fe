import math

import pytest
from pyspark.sql.functions import col, transform

from riskframe.functions.arithmetic import flag, floor_divide, positive_part, ratio
from riskframe.functions.csv_fields import (
    as_decimal,
    as_integer,
    field_text,
    split_fields,
)
from riskframe.functions.literals import create_literal_df, double_sql
from riskframe.functions.rowwise import row_count_equal, row_mean, row_median, row_sum
from riskframe.operators.cleaning import (
    nullify_day_placeholders,
    nullify_non_finite,
    nullify_text_placeholders,
)
from tests.helpers import column, create_df, collect_sorted_tuples


def test_ratio_is_infinite_for_zero_denominator_and_null_for_zero_over_zero(spark):
    pairs = [(50, 100), (10, 0), (-10, 0), (10, -0.0), (0, 0), (None, 0), (1, None)]
    quotients = column(create_df(spark, "a double, b double", *pairs), ratio("a", "b"))
    assert quotients == [0.5, math.inf, -math.inf, math.inf, None, None, None]


def test_floor_divide_rounds_toward_negative_infinity(spark):
    df = create_df(spark, "x double", (7,), (-1,), (-8,), (4e30,), (None,))
    assert column(df, floor_divide(col("x"), 4)) == [1, -1, -2, 1e30, None]


def test_flag_and_positive_part_return_zero_for_null(spark):
    df = create_df(spark, "x double", (3,), (-3,), (None,))
    assert column(df, flag(col("x") > 0)) == [1, 0, 0]
    assert column(df, positive_part(col("x"))) == [3, 0, 0]


def test_row_statistics_skip_nulls(spark):
    columns = ["a", "b.c", "d"]
    rows = [(0.25, None, 0.75), (None, None, None), (9, 1, 2), (None, 1, None)]
    df = create_df(spark, "a double, `b.c` double, d double", *rows)
    assert column(df, row_sum(columns)) == [1, 0, 12, 1]
    assert column(df, row_mean(columns)) == [0.5, None, 4, 1]
    assert column(df, row_median(columns)) == [0.5, None, 2, 1]
    assert column(df, row_count_equal(columns, 1)) == [0, 0, 1, 1]


def test_placeholders_are_nullified_only_where_they_mean_missing(spark):
    rows = [
        (365243, 365243, "XNA"),
        (math.inf, math.nan, "xna"),
        (-5, -math.inf, "XAP "),
    ]
    df = create_df(spark, "days_x double, amount double, kind string", *rows)
    cleaned = nullify_non_finite(
        nullify_text_placeholders(nullify_day_placeholders(df))
    )
    assert collect_sorted_tuples(cleaned) == [
        (None, None, "xna"),
        (None, 365243, None),
        (-5, None, "XAP "),
    ]


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, -math.inf]
)
def test_literals_round_trip_through_spark(spark, value):
    df = create_literal_df(
        spark, [{"x": value, "text": "${x} '\\ 😀"}], "x double, text string"
    )
    assert collect_sorted_tuples(df.selectExpr("*", double_sql(value))) == [
        (value, "${x} '\\ 😀", value)
    ]


def test_split_fields_parses_only_well_formed_lines(spark):
    lines = ["a,b,c", ',"x,""y""",', "a,b", "a,b,c,d", 'a,"b,c', 'a,"b"x,c', 'a,b"x,NA']
    lines.append("x," * 50_000)
    df = create_df(spark, "line string", *((line,) for line in lines))
    fields = column(df, transform(split_fields(col("line"), 3), field_text))
    expected = [
        ["a", "b", "c"],
        [None, 'x,"y"', None],
        None,
        None,
        None,
        None,
        ["a", 'b"x', None],
    ]
    assert fields == [*expected, None]


def test_numeric_parsers_accept_only_plain_finite_numbers(spark):
    texts = [
        "5",
        "+5",
        "5.0",
        "-.5e1",
        str(2**63),
        " 5",
        "5\n",
        "1,000",
        "1d",
        "1e999",
        "inf",
        "٥",
    ]
    df = create_df(spark, "text string", *((text,) for text in texts))
    assert column(df, as_integer(col("text"))) == [5, 5] + [None] * 10
    assert column(df, as_decimal(col("text"))) == [5, 5, 5, -5, 2.0**63] + [None] * 7
