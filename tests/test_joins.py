import pytest
from pyspark.sql.functions import spark_partition_id

from riskframe.operators.joins import (
    left_join_all,
    join_history_to_spine,
    find_hot_keys,
    look_up,
    replace_columns,
)
from riskframe.operators.profiling import check_referential_integrity
from tests.helpers import create_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half of its rows and a lookup table of even keys only."""
    ids = spark.range(0, 8_000, numPartitions=32)
    df = ids.selectExpr("id", "IF(id % 2 = 0, 0, id DIV 8) AS key")
    return df, spark.range(0, 1_000, 2).selectExpr("id AS key", "id * 10 AS found")


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and AQE so that small tables use shuffle joins, like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_look_up_matches_plain_join(skewed, how):
    df, lookup_df = skewed
    assert collect_sorted_tuples(
        look_up(df, lookup_df, "key", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", [0, None])
@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct", "identical"]
)
def test_look_up_distributes_hot_key_across_partitions(
    skewed, shuffled_joins, hot, columns
):
    df, lookup_df = skewed
    df = df.replace({0: hot}, subset="key").select(columns)
    assert list(find_hot_keys(df, "key")) == [hot]
    partition_counts = (
        look_up(df, lookup_df, "key", "left").groupBy(spark_partition_id()).count()
    )
    sizes = [n for _, n in partition_counts.collect()]
    assert sum(sizes) == 8_000 and max(sizes) < 8_000 / 3


def test_low_frequency_key_is_hot_when_it_exceeds_rows_per_task(spark):
    df = spark.range(10_000).selectExpr("IF(id < 40, 0, id) AS key")
    assert find_hot_keys(df, "key") == {} and find_hot_keys(
        df, "key", rows_per_task=30
    ) == {0: 40}


def test_join_history_to_spine_drops_orphans_and_keeps_unmatched_spine_keys(spark):
    history = create_df(spark, "id int, key int", (10, 1), (11, 1), (11, 1), (12, 9))
    spine = create_df(spark, "key int, label int", (1, 0), (2, 1))
    expected = [(None, 2, 1), (10, 1, 0), (11, 1, 0), (11, 1, 0)]
    assert (
        collect_sorted_tuples(join_history_to_spine(history, spine, "key")) == expected
    )


def test_left_join_all_leaves_counts_null_for_unmatched_keys(spark):
    spine = create_df(spark, "key int", (1,), (2,))
    joined = left_join_all(spine, "key", create_df(spark, "key int, n int", (1, 3)))
    assert collect_sorted_tuples(joined) == [(1, 3), (2, None)]


def test_replace_columns_preserves_keys_and_column_order_and_drops_old_values(spark):
    df = create_df(spark, "key int, a int, b int", (1, 10, 100), (2, 20, 200))
    replaced = replace_columns(
        df, create_df(spark, "key int, a int", (1, 11), (3, 33)), "key"
    )
    assert replaced.columns == ["key", "a", "b"]
    assert collect_sorted_tuples(replaced) == [(1, 11, 100), (2, None, 200)]


def test_referential_integrity_counts_orphans_and_handles_empty_child_table(spark):
    parent = create_df(spark, "key int", (1,), (2,))
    children = {
        "some": create_df(spark, "key int", (1,), (9,), (9,)),
        "none": create_df(spark, "key int"),
    }
    assert collect_sorted_tuples(
        check_referential_integrity(parent, children, "key")
    ) == [
        ("none", "key", 0, 0, 0, 0, 2, 0),
        ("some", "key", 3, 2, 2, 1, 1, 2),
    ]
