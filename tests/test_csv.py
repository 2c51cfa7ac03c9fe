"""Test CSV file I/O and line ingestion. All data, including malformed records, is synthetic."""

import csv

import pytest
from pyspark.sql.types import StructType

from riskframe.plans.ingest import (
    compare_csv_types,
    load_csv_folder,
    sorted_bureau_export,
)
from riskframe.sources.csv_files import (
    HeaderMismatchError,
    infer_csv_schema,
    read_csv,
    write_csv,
)
from riskframe.sources.csv_lines import IngestedLines, LineFormat
from riskframe.sources.schemas import SCHEMAS
from tests.helpers import create_df, to_pandas, collect_sorted_tuples

CSV_SCHEMA = "id bigint, text string, amount double"


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(CSV_SCHEMA)


def test_round_trip_preserves_strings_and_numbers(spark, tmp_path, schema):
    texts = ["a,b", 'say "hi"', " padded ", "two\nlines", "cr\r\nlf", "back\\"]
    texts += ["#1", "XNA", "😀", None]
    rows = [
        (2**63 - 1 - index, text, 0.1 * index * 1e-7)
        for index, text in enumerate(texts)
    ]
    df = create_df(spark, CSV_SCHEMA, *rows)
    path = write_csv(df, str(tmp_path), "table", single_file=True)
    assert collect_sorted_tuples(
        read_csv(spark, path, schema)
    ) == collect_sorted_tuples(df)


@pytest.fixture
def small_splits(spark):
    """Return a session that splits even a file of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("text", ['a,"b"', "a\nb", '\n\n"\r\n \n' * 9])
def test_large_file_is_partitioned_even_with_multiline_records(
    small_splits, tmp_path, schema, text
):
    df = create_df(
        small_splits, CSV_SCHEMA, *((index, text, 1) for index in range(200))
    )
    path = write_csv(df, str(tmp_path), "t", single_file=True)
    loaded_df = read_csv(small_splits, path, schema)
    assert (
        collect_sorted_tuples(loaded_df) == collect_sorted_tuples(df)
        and loaded_df.rdd.getNumPartitions() > 1
    )


@pytest.mark.parametrize("last_text", ["d", "d\r\ne"])
@pytest.mark.parametrize("copies", [1, 60])
def test_line_endings_and_blank_lines_are_handled_consistently(
    small_splits, tmp_path, schema, last_text, copies
):
    records = f'1,a,1\n2,b,\r\n  \n\r\n3,"c",3\r\n4,"{last_text}",4\n'
    (tmp_path / "t.csv").write_bytes(f"\nid,text,amount\r\n{records * copies}".encode())
    expected = [(1, "a", 1), (2, "b", None), (3, "c", 3), (4, last_text, 4)] * copies
    assert collect_sorted_tuples(
        read_csv(small_splits, str(tmp_path / "t.csv"), schema)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "later_file",
    [
        "id,text,amount\n2,b,lots\n",
        "id,amount,text\n2,3,4\n",
        'id,x,amount\n2,"\n",4\n',
    ],
)
def test_failed_reload_preserves_existing_table(spark, tmp_path, schema, later_file):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv/1.csv").write_text(f"id,text,amount\n1,{'a' * 40},2\n")
    load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), {"t": schema})
    (tmp_path / "t.csv/2.csv").write_text(later_file)
    with pytest.raises(Exception, match="lots|header"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), {"t": schema})
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/t.parquet"))
    ) == [(1, "a" * 40, 2)]


def test_initial_load_does_not_checkpoint(spark, tmp_path, schema, monkeypatch):
    (tmp_path / "t.csv").write_text("id,text,amount\n1,a,2\n")
    checkpoints = []
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", lambda df: checkpoints.append(df) or df
    )
    load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), {"t": schema})
    assert not checkpoints
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["t.parquet"]


def test_load_is_idempotent_for_edge_case_rows(spark, tmp_path, schema):
    (tmp_path / "odd.csv").write_text(
        'id,text,amount\n,,\n1,"a\nb",NA\n2, c,3\n2, c,3\n'
    )
    (tmp_path / "empty.csv").write_text("id,text,amount\n")
    expected = [(None, None, None), (1, "a\nb", None), (2, " c", 3), (2, " c", 3)]
    data_dir = str(tmp_path)
    schemas = {"odd": schema, "empty": schema}
    reports = []
    for _ in range(2):
        reports.append(
            collect_sorted_tuples(load_csv_folder(spark, data_dir, data_dir, schemas))
        )
        assert (
            collect_sorted_tuples(spark.read.parquet(f"{data_dir}/odd.parquet"))
            == expected
        )
        assert (
            collect_sorted_tuples(spark.read.parquet(f"{data_dir}/empty.parquet")) == []
        )
    assert reports[0] == reports[1] and [row[2] for row in reports[0]] == [
        0,
        0,
        0,
        4,
        4,
        4,
    ]


def test_failed_initial_load_creates_no_tables(spark, tmp_path, schema):
    (tmp_path / "good.csv").write_text("id,text,amount\n1,a,2\n")
    (tmp_path / "bad.csv").write_text("id,text,amount\n1,a,lots\n")
    with pytest.raises(Exception, match="lots"):
        load_csv_folder(
            spark, str(tmp_path), str(tmp_path), {"good": schema, "bad": schema}
        )
    assert {path.name for path in tmp_path.iterdir()} == {"good.csv", "bad.csv"}


def test_write_overwrites_only_previous_output(spark, tmp_path, schema):
    (tmp_path / "notes.txt").write_text("kept")
    write_csv(create_df(spark, CSV_SCHEMA, (1, "old", 1)), str(tmp_path), "table")
    path = write_csv(
        create_df(spark, CSV_SCHEMA, (2, "new", 2)), str(tmp_path), "table"
    )
    assert collect_sorted_tuples(read_csv(spark, path, schema)) == [(2, "new", 2)]
    assert (tmp_path / "notes.txt").exists()


def test_loads_external_file_with_null_markers(spark, tmp_path, schema):
    (tmp_path / "t.csv").write_bytes(
        b"ID,TEXT,AMOUNT\r\n1.0,N/A,NaN\r\nNULL,na,2\r\n3,,NA\r\n"
    )
    report = load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), {"t": schema})
    assert collect_sorted_tuples(report) == [
        ("t", "amount", 3, 2, 2, 2, None),
        ("t", "id", 3, 1, 1, 3, None),
        ("t", "text", 3, 2, None, None, 2),
    ]
    assert spark.read.parquet(str(tmp_path / "out/t.parquet")).schema == schema


@pytest.mark.parametrize("header", ["id,amount,text", "id,text", "id,text,price"])
def test_header_mismatch_aborts_load_before_writing(spark, tmp_path, schema, header):
    (tmp_path / "good.csv").write_text("id,text,amount\n1,a,2\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(HeaderMismatchError, match="bad.csv"):
        schemas = {"good": schema, "bad": schema}
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), schemas)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("id,text,amount\n1,a,lots\n", "lots"),
        ("id,text,amount\n1.5,a,2\n", "not a valid bigint"),
        *(
            (f"id,text,amount\n1,a,{invalid_value}\n", "valid double")
            for invalid_value in ("1d", "0x1p3", "Infinity", "1e999")
        ),
        ("id,text,amount\n1,a\n", "MALFORMED"),
        ('id,text,amount\n1,"a\nb"\n', "MALFORMED"),
        ("id,amount,text\n1,2,3\n", "header does not conform"),
    ],
)
def test_malformed_files_raise_instead_of_loading_nulls(
    spark, tmp_path, schema, content, complaint
):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path / "t.csv"), schema).collect()


def test_infers_schema_from_all_records(spark, tmp_path):
    (tmp_path / "t.csv").write_text("A,B,C,D,E\n1,1,1,1,\n2,NA,2.5,x,\n")
    inferred = infer_csv_schema(spark, str(tmp_path / "t.csv"))
    assert inferred == StructType.fromDDL(
        "a bigint, b double, c double, d string, e double"
    )


def test_compares_inferred_and_declared_types(spark, tmp_path, schema):
    (tmp_path / "t.csv").write_text("ID,AMOUNT,EXTRA\n1,lots,2\n")
    assert collect_sorted_tuples(
        compare_csv_types(spark, str(tmp_path), {"t": schema})
    ) == [
        ("t", "amount", "double", "string"),
        ("t", "extra", None, "bigint"),
        ("t", "id", "bigint", "bigint"),
        ("t", "text", "string", None),
    ]


def test_routes_lines_to_typed_table_or_quarantine_and_rerun_overwrites_both(
    spark, tmp_path, schema
):
    texts = [
        '"ID",TEXT',
        "",
        '1,"a,b",NA',
        "1,a",
        "x,a,y",
        ",a,1",
        "2,a,1 ",
        '"2","null","1e2"',
    ]
    rows = [(index, "f.csv", text) for index, text in enumerate(texts)]
    lines = create_df(spark, SCHEMAS["bureau_csv_lines"].toDDL(), *rows)
    ingested = IngestedLines(spark, str(tmp_path), LineFormat(schema, keys=["id"]))
    ingested.replace(lines)
    assert collect_sorted_tuples(ingested.typed_table()) == [
        (1, "a,b", None),
        (2, None, 100),
    ]
    assert collect_sorted_tuples(ingested.quarantine()) == [
        ("f.csv", 3, "1,a", "bad_shape"),
        ("f.csv", 4, "x,a,y", "bad_key"),
        ("f.csv", 5, ",a,1", "bad_key"),
        ("f.csv", 6, "2,a,1 ", "bad_number"),
    ]
    assert collect_sorted_tuples(ingested.tally("amount", "total")) == [
        ("f.csv", 2, 2, 4, 100)
    ]

    ingested.replace(lines.where("line_id = 2"))
    assert (ingested.typed_table().count(), ingested.quarantine().count()) == (1, 0)


def test_export_writes_all_credits_in_sorted_order(spark, odd_dir, tmp_path):
    actual = to_pandas(sorted_bureau_export(spark, odd_dir, str(tmp_path)), "position")
    credits = to_pandas(spark.read.parquet(f"{odd_dir}/bureau.parquet"))
    expected = credits.sort_values(["sk_id_curr", "days_credit", "sk_id_bureau"])
    assert actual.reset_index(drop=True).equals(
        expected[actual.columns].reset_index(drop=True)
    )

    records = []
    for path in sorted((tmp_path / "bureau_export").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert list(records[0]) == [*credits.columns, "position"]
    assert [int(record["position"]) for record in records] == list(
        range(1, len(credits) + 1)
    )
