"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = """
    c0 c1 id id_hash text_hash salt result_0 wanted ranges edits copy row_key pool rest a.b `x`
""".split()

SYLLABLES = "ka lo mi ren tu sa vel or né pi".split()


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "xx"),
        (2, "", "xx"),
        (3, " \t\r\n\x0b\x0c ", None),
        (4, "One", "xx"),
        (5, "Two  WORDS", "xx"),
        (
            6,
            "İstanbul ΟΔΟΣ e\u0301 漢字 🙂 it's a\u00a0b\x1cc\x00d <|endoftext|> 12,5%",
            "yy",
        ),
        (7, generate_text(7, long_words), "xx"),
        (8, "z" * 5_000, "xx"),
        (9, generate_text(9, 120), "xx"),
        (9, generate_text(9, 120), "xx"),
        (10, generate_text(10, 120), "xx"),
        (10, generate_text(11, 120), "xx"),
        (None, generate_text(12, 120), "xx"),
        (None, generate_text(13, 120), None),
        (None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, *rows).repartition(3)


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return create_documents_df(
        spark, [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
