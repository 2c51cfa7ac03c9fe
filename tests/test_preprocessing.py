import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.models.persistence import load_components, save_components
from riskframe.operators.joins import left_join_all
from riskframe.preprocessing.drop import NullLimit, SparseColumnDropper
from riskframe.preprocessing.encode import (
    CategoryEncoder,
    OneHotEncoder,
    build_one_hot_entries,
    expand_category_columns,
)
from riskframe.preprocessing.impute import (
    MeanImputer,
    MedianImputer,
    ModeImputer,
    RoleImputer,
)
from riskframe.preprocessing.scale import MatrixPreparer, MinMaxScaler, Standardizer
from tests.helpers import create_df, collect_sorted_tuples

# Sorted by code point; UTF-16 ordering would swap the last two values.
CONFUSABLE_STRINGS = ["", "Cafe", "cafe", "cafe ", "café", "café", "￮", "😀"]


@pytest.fixture(scope="module")
def categories(spark):
    rows = [
        (index, text, [10, 9, -1][index % 3], None)
        for index, text in enumerate(CONFUSABLE_STRINGS)
    ]
    return create_df(spark, "id int, text string, number int, empty string", *rows)


@pytest.mark.parametrize("max_listed", [100, 4, 1], ids=["listed", "mixed", "joined"])
def test_category_codes_follow_sort_order_for_every_lookup_strategy(
    spark, categories, max_listed
):
    encoder = CategoryEncoder(["text", "number", "empty"], max_listed=max_listed).fit(
        categories
    )
    unseen_df = create_df(
        spark, categories.schema.toDDL(), (8, "new", 5, "new"), (9, None, None, None)
    )
    expected = [(index, index, [2, 1, 0][index % 3], 0) for index in range(8)]
    encoded_df = encoder.transform(categories.union(unseen_df))
    assert collect_sorted_tuples(encoded_df) == [*expected, (8, 8, 3, 0), (9, 8, 3, 0)]


def test_ignored_values_are_encoded_like_null(spark):
    df = create_df(spark, "id int, text string", (1, "Z"), (2, "XNA"), (3, None))
    encoded_df = CategoryEncoder(["text"], ignore=["XNA"]).fit(df).transform(df)
    assert collect_sorted_tuples(encoded_df) == [(1, 0), (2, 1), (3, 1)]


def test_saved_encoder_includes_its_lookup_table(categories, tmp_path):
    encoder = CategoryEncoder(["text"], max_listed=1).fit(categories)
    save_components({"codes": encoder}, str(tmp_path / "model"))
    loaded = load_components(str(tmp_path / "model"))["codes"]
    assert loaded.learned["table"].startswith(str(tmp_path))
    assert collect_sorted_tuples(loaded.transform(categories)) == collect_sorted_tuples(
        encoder.transform(categories)
    )


@pytest.mark.parametrize("max_listed", [100, 1], ids=["listed", "joined"])
def test_one_hot_creates_distinct_columns_for_confusable_strings(
    spark, categories, max_listed
):
    encoder = OneHotEncoder(["text"], max_listed=max_listed).fit(categories)
    assert collect_sorted_tuples(encoder.categories(spark)) == [
        (index, "text", category) for index, category in enumerate(CONFUSABLE_STRINGS)
    ]
    df = create_df(spark, "id int, text string", (1, "cafe"), (2, "new"), (3, None))
    one_hot_df = expand_category_columns(encoder.transform(df), {"flags": encoder})
    assert len({name.lower() for name in one_hot_df.columns}) == 1 + len(
        CONFUSABLE_STRINGS
    )
    assert [row[1:] for row in collect_sorted_tuples(one_hot_df)] == [
        (0, 0, 1, 0, 0, 0, 0, 0),
        (0,) * 8,
        (0,) * 8,
    ]


def test_sparse_shares_are_imputed_and_scaled_like_dense_columns(spark):
    history = [
        (key, text)
        for key, texts in enumerate(["aab", "ab", "ac", "aaad", "eb"])
        for text in texts
    ]
    history_df = create_df(spark, "key int, text string", *history, (1, None))
    encoder = OneHotEncoder(["text"]).fit(history_df)
    shares_df = left_join_all(
        spark.range(-1, 5).toDF("key"), "key", encoder.shares(history_df, "key")
    )
    expanded_df = expand_category_columns(shares_df, {"flags": encoder})
    sparse_df, dense_df = (
        MatrixPreparer(df.columns[1:]).fit(df.filter("key < 4")).transform(df)
        for df in (shares_df, expanded_df)
    )
    assert collect_sorted_tuples(
        expand_category_columns(sparse_df, {"flags": encoder})
    ) == collect_sorted_tuples(dense_df)


def test_one_hot_entries_index_categories_across_all_columns(categories):
    encoder = CategoryEncoder(["number", "text"], max_listed=7).fit(categories)
    entries = collect_sorted_tuples(
        build_one_hot_entries(categories, "id", encoder).filter("id = 1")
    )
    assert entries == [
        (1, "number", "number_9", 1, 11),
        (1, "text", "text_Cafe", 4, 11),
    ]


@pytest.mark.parametrize(
    "limit", [NullLimit("null_share", 0.7), NullLimit("n_null", 7)]
)
def test_drops_only_columns_strictly_above_null_limit(spark, limit):
    df = spark.range(10).selectExpr(
        "IF(id < 7, NULL, 1) AS at", "IF(id < 8, NULL, 1) AS over"
    )
    assert SparseColumnDropper(df.columns, limit).fit(df).transform(df).columns == [
        "at"
    ]


@pytest.mark.parametrize(
    "imputer, fill", [(MedianImputer, 2.5), (MeanImputer, 3.0), (ModeImputer, 1.0)]
)
def test_imputers_use_training_statistics_and_drop_all_null_columns(
    spark, imputer, fill
):
    schema = "x double, empty double"
    train_df = create_df(spark, schema, *((x, None) for x in (1, 2, 3, 6, None)))
    test_df = create_df(spark, schema, (None, 1), (math.inf, 1), (50, 1))
    assert collect_sorted_tuples(
        imputer(["x", "empty"]).fit(train_df).transform(test_df)
    ) == [(fill,), (fill,), (50,)]


def test_approximate_median_is_one_of_the_middle_values(spark):
    train_df = create_df(
        spark, "x double, empty double", *((x, None) for x in (1, 2, 9, None))
    )
    imputed_df = (
        MedianImputer(["x", "empty"], exact=False).fit(train_df).transform(train_df)
    )
    assert collect_sorted_tuples(imputed_df) == [(1,), (2,), (2,), (9,)]


def test_role_imputer_treats_ten_distinct_values_as_continuous_and_nine_as_discrete(
    spark,
):
    train_df = spark.range(11).selectExpr(
        "nullif(id, 10) AS ten",
        "nullif(id, 10) % 9 AS nine",
        "IF(id = 10, NULL, IF(id < 5, 'b', 'a')) AS text",
    )
    imputed_df = (
        RoleImputer(train_df.columns)
        .fit(train_df)
        .transform(train_df.filter("ten IS NULL"))
    )
    assert collect_sorted_tuples(imputed_df) == [(4.5, 0, "a")]


def test_scalers_do_not_clip_and_use_unit_scale_for_constant_columns(spark):
    schema = "x double, constant double"
    train_df = create_df(spark, schema, (1, 5), (3, 5))
    test_df = create_df(spark, schema, (5, 5), (None, 7))
    scaled_df = MinMaxScaler(train_df.columns).fit(train_df).transform(test_df)
    assert collect_sorted_tuples(scaled_df) == [(None, 2), (2, 0)]
    standardized_df = Standardizer(train_df.columns).fit(train_df).transform(test_df)
    assert collect_sorted_tuples(standardized_df) == [(None, 2), (3, 0)]


def test_preprocessing_pipeline_round_trips_through_save_and_load(spark, tmp_path):
    df = create_df(
        spark, "text string, `x.y` double", ("b", 1), ("a", None), (None, 5), ("b", 2)
    )
    stages = [ModeImputer(["text"]), CategoryEncoder(["text"]), MatrixPreparer(["x.y"])]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "pipeline"))
    prepared_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    assert collect_sorted_tuples(prepared_df) == [(0, 0.25), (1, 0), (1, 0.25), (1, 1)]
