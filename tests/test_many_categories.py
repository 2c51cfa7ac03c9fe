"""Tests for jobs on high-cardinality data: three columns with 5,000 synthetic categories each."""

import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.features import bureau, pos
from riskframe.models import catalog
from riskframe.models.learners import Boosted
from riskframe.models.source_model import SourceModel
from riskframe.plans import feature_table
from riskframe.sources.schemas import CREDIT_TABLES
from riskframe.sources.tables import TableCatalog
from tests.helpers import pairwise_auc, to_pandas, collect_sorted_tuples

N_CATEGORIES = 5_000
HIGH_CARDINALITY_COLUMNS = {
    "pos_cash_balance": "name_contract_status",
    "bureau_balance": "status",
    "previous_application": "name_goods_category",
}
STUMP = Boosted(trees=1, max_depth=1, min_leaf_rows=1)


@pytest.fixture(scope="module")
def wide_dir(small_dir, tmp_path_factory) -> str:
    """Write high-cardinality tables where the last goods category perfectly predicts default."""
    output_dir = tmp_path_factory.mktemp("wide")
    for name in CREDIT_TABLES.keys() - HIGH_CARDINALITY_COLUMNS.keys():
        shutil.copy(f"{small_dir}/{name}.parquet", output_dir)
    for name, column in HIGH_CARDINALITY_COLUMNS.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = table.to_pylist()
        new_rows = [
            rows[n % len(rows)] | {column: f"made up {n}"} for n in range(N_CATEGORIES)
        ]
        if name == "previous_application":
            defaulters = pd.read_parquet(
                f"{small_dir}/application_train.parquet"
            ).query("target == 1")
            new_rows += [
                rows[0] | {"sk_id_curr": applicant_id, column: "zz"}
                for applicant_id in defaulters["sk_id_curr"]
            ]
            new_rows = [row | {"sk_id_prev": -1 - n} for n, row in enumerate(new_rows)]
        pq.write_table(
            pa.Table.from_pylist(rows + new_rows, table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_category_shares_equal(shares_df, expected: pd.DataFrame) -> None:
    actual = to_pandas(shares_df).pivot(
        index="sk_id_curr", columns="status", values="share"
    )
    assert actual.shape[1] > N_CATEGORIES
    pd.testing.assert_frame_equal(actual, expected, check_names=False)


def test_status_shares_match_pandas(spark, wide_dir):
    loans = pd.read_parquet(f"{wide_dir}/pos_cash_balance.parquet").query(
        "name_contract_status != 'XNA'"
    )
    dummies = pd.get_dummies(loans["name_contract_status"])
    assert_category_shares_equal(
        pos.pos_status_shares(spark, wide_dir),
        dummies.groupby(loans["sk_id_curr"]).mean(),
    )

    balances = pd.read_parquet(f"{wide_dir}/bureau_balance.parquet")
    applicant_ids = pd.read_parquet(f"{wide_dir}/bureau.parquet").set_index(
        "sk_id_bureau"
    )["sk_id_curr"]
    per_credit = (
        pd.get_dummies(balances["status"]).groupby(balances["sk_id_bureau"]).mean()
    )
    expected = per_credit.join(applicant_ids, how="inner").groupby("sk_id_curr").mean()
    assert_category_shares_equal(bureau.bureau_status_shares(spark, wide_dir), expected)


def test_last_category_is_used_as_feature_after_save_and_load(
    spark, wide_dir, tmp_path
):
    tables = TableCatalog(spark, wide_dir)
    model = SourceModel.fit(catalog.PREVIOUS, tables, STUMP)
    split_counts = model.split_counts()
    assert (
        len(split_counts) > N_CATEGORIES and split_counts["name_goods_category_zz"] == 1
    )
    model.save(str(tmp_path / "model"))
    loaded = SourceModel.load(str(tmp_path / "model"))
    scores = to_pandas(loaded.score(tables, tables["application_train"]))
    assert pairwise_auc(scores["target"], scores["score"]) == 1


def test_feature_table_stores_one_column_per_category(
    spark, small_dir, wide_dir, tmp_path
):
    for name in CREDIT_TABLES:
        shutil.copy(
            f"{wide_dir if name == 'previous_application' else small_dir}/{name}.parquet",
            tmp_path,
        )
    assert (
        feature_table.applicant_feature_table(
            spark, str(tmp_path), str(tmp_path)
        ).count()
        == 120
    )
    stored = pq.ParquetDataset(tmp_path / "applicant_features.parquet")
    assert sum("_made_up_" in name for name in stored.schema.names) == N_CATEGORIES
    (last_category_col,) = (
        name for name in stored.schema.names if name.endswith("_zz")
    )
    pdf = stored.read(["target", last_category_col]).to_pandas()
    assert ((pdf[last_category_col] > 0) == (pdf["target"] == 1)).all()
