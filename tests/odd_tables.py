"""Copy the test tables and inject edge cases, keeping keys and labels valid."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.schemas import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "target",
    "months_balance",
    "line_id",
    "file_name",
    "c_custkey",
    "o_orderkey",
}
TABLES_ALLOWING_DUPLICATES = {
    "bureau_balance",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
}
ALL_NULL_COLUMNS = {
    "application_train": {"dwelling_area", "referral_channel", "flag_document_5"},
    "credit_card_balance": {"cnt_drawings_atm_current"},
    "previous_application": {"name_type_suite", "rate_interest_privileged"},
}

# These strings and malformed CSV lines are synthetic test data.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "XNA",
    "xna",
    "XAP ",
    "NA",
    "a`b.c",
    "${x}",
    'say "hi",\r\nbye\\',
    "￮",
    "😀",
]
EDGE_CASE_NUMBERS = [0.0, 0.0, -1.0, 365243.0, -90.0]
LINE_CORRUPTIONS = [
    lambda line: line.replace("local", '"lo,""c"",al"'),
    lambda line: line.replace("local", '"local'),
    lambda line: line.replace("local", 'lo"cal'),
    lambda line: line.replace(",0", ",1e999", 1),
    lambda line: line.replace(",0", ", 0", 1),
    lambda line: line.replace(",0,", ",+.5E1,", 1),
    lambda line: line.replace(",0,", ",1d,", 1),
    lambda line: "9223372036" + line,
    lambda line: line + "\n",
    lambda line: ",".join([line] * 200),
]


def write_edge_case_tables(
    source_dir: str, output_dir: Path, nan_for_null: bool
) -> str:
    """Write the edge-case tables. The output is deterministic for a given ``nan_for_null``."""
    hot_applicant_id = pq.read_table(f"{source_dir}/application_train.parquet")[0][
        7
    ].as_py()
    for name in [*SCHEMAS, "customer", "orders", "lineitem"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, rng = table.to_pylist(), random.Random(name)
        for index, row in enumerate(rows):
            if (
                "sk_id_curr" in row
                and not name.startswith("application")
                and index % 3 == 0
            ):
                row["sk_id_curr"] = hot_applicant_id
            for field in table.schema:
                row[field.name] = _generate_edge_case_value(
                    name, field, row[field.name], rng
                )
                is_null_double = row[field.name] is None and field.type == pa.float64()
                if nan_for_null and is_null_double and index % 2:
                    row[field.name] = float("nan")
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rows[::10]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_edge_case_value(
    table_name: str, field: pa.Field, value, rng: random.Random
):
    if field.name in NON_NULLABLE_COLUMNS or field.name.startswith("sk_id_"):
        return value
    draw = rng.random()
    if field.name == "line_text":
        return rng.choice(LINE_CORRUPTIONS)(value) if draw < 0.2 else value
    if draw < 0.08 or field.name in ALL_NULL_COLUMNS.get(table_name, ()):
        return None
    if draw < 0.12 and field.type == pa.string():
        return rng.choice(EDGE_CASE_STRINGS)
    if draw < 0.12 and field.type == pa.float64():
        return rng.choice(EDGE_CASE_NUMBERS)
    return value
