"""Test category shares computed over multiple low-cardinality columns."""

from riskframe.operators.shares import (
    compute_sparse_means,
    get_sparse_widths,
    extract_sparse_positions,
)
from riskframe.preprocessing.encode import OneHotEncoder
from tests.helpers import (
    create_df,
    get_physical_plan,
    count_shuffled_rows,
    collect_sorted_tuples,
)


def test_low_cardinality_shares_shuffle_one_row_per_key(spark):
    train_rows = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, None, "y"),
        (2, None, None),
        (None, "a", "y"),
    ]
    schema = "key int, kind string, state string"
    encoder = OneHotEncoder(["kind", "state"]).fit(
        create_df(spark, schema, *train_rows)
    )
    df = create_df(spark, schema, *train_rows, (3, "unseen", "y"))
    shares = encoder.shares(df, "key")
    assert get_sparse_widths(shares) == {"flags": 4}
    assert collect_sorted_tuples(shares) == collect_sorted_tuples(
        compute_sparse_means(encoder.transform(df), "key", "flags")
    )

    uniform_df = spark.range(0, 100, 1, 2).selectExpr(
        "id DIV 10 AS key", "'a' AS kind", "'x' AS state"
    )
    assert count_shuffled_rows(encoder.shares(uniform_df, "key")) == 10


def test_extracts_sparse_positions_without_building_map_per_row(spark, capsys):
    entries = "array(struct(2 AS position, id / 4 AS value), struct(5 AS position, 1D AS value))"
    df = spark.range(3).selectExpr(
        "id", f"IF(id > 0, slice({entries}, 1, int(id)), NULL) AS own"
    )
    extracted_df = extract_sparse_positions(df, "own", {0: "a", 2: "b", 5: "c"}).drop(
        "own"
    )
    assert "map_from_entries" not in get_physical_plan(extracted_df, capsys)
    assert collect_sorted_tuples(extracted_df) == [
        (0, None, None, None),
        (1, 0, 0.25, 0),
        (2, 0, 0.5, 1),
    ]
