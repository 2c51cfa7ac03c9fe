"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from riskframe.functions.literals import quoted
from riskframe.llm import pii, quality, queries, repeats, simhash
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import resolve_output_folder, resolve_output_path


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents that become empty."""
    deduped_df = repeats.remove_repeats(
        _pack_non_text_columns(docs), whole_characters=True
    )
    retained_df = deduped_df.filter("length(kept) > 0 OR n_bytes = 0")
    return _unpack_with_new_text(
        retained_df, when(col("has_text"), col("kept").cast("string")), docs
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values. No documents are dropped."""
    pseudonymized_df = pii.pseudonymize_pii(
        _pack_non_text_columns(docs), queries.get_surrogate_key(spark)
    )
    return _unpack_with_new_text(pseudonymized_df, col("text"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the `STAGES` on the ``documents`` table in ``sf_dir``.

    Intermediate results are written as Parquet to ``work_dir``, which defaults to a new folder in
    the shared directory. This truncates lineage, so losing an executor never forces earlier
    pipeline stages to be recomputed.
    """
    output_dir = resolve_output_folder(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        path = resolve_output_path(output_dir, f"{name}.parquet")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return last_stage(spark, docs, sf_dir)


def _pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so operator output columns cannot overwrite them."""
    passthrough_struct = struct(*map(quoted, docs.drop("text").columns)).alias("rest")
    return docs.select(
        "doc_id", "text", isnotnull("text").alias("has_text"), passthrough_struct
    )


def _unpack_with_new_text(
    packed_df: DataFrame, text: Column, original_df: DataFrame
) -> DataFrame:
    updated_columns = {"text": text, "n_chars": length(text).cast("long")}
    return packed_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in original_df.columns
        )
    )
