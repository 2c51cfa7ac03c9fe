"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from riskframe.llm import (
    bpe,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
)
from riskframe.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from riskframe.sources.tables import read_table

BPE_TOKENIZER = "word_bpe_49k.json"
WORD_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
CONVERSATION_LIMITS = packing.SequenceLimits(tokens=8192, segments=16, loss_tokens=6144)
QUERY_SAMPLE_INTERVAL = 20

# Spark redacts config values whose name contains "secret". The fallback key makes trial runs
# reproducible, but it is public, so anyone can test guesses against the surrogates it generates.
SURROGATE_KEY_CONF = "spark.riskframe.surrogates.secret"
FALLBACK_SURROGATE_KEY = "public key for trial runs"

log = logging.getLogger(__name__)

SITE_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)

# Advertising, tracking and gambling hosts, login pages and downloads.
URL_BLOCKLIST_RULES = (
    Rule(BLOCK, "ads.*/"),
    Rule(BLOCK, "ads-*/"),
    Rule(BLOCK, "*-track.*/"),
    Rule(BLOCK, "*casino*/"),
    Rule(BLOCK, "*/*wp-login.php"),
    Rule(BLOCK, "*/*.exe$"),
    Rule(BLOCK, "*/*.zip$"),
)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of 2,048 tokens.

    Each chunk's token IDs are replaced by a checksum to avoid shuffling them.
    """
    texts_df = docs.select("doc_id", "text")
    chunks_df = packing.chunk_documents(
        texts_df, bpe.resolve_tokenizer_path(BPE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    metadata_df = chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens"
    )
    packed_df = packing.pack(metadata_df, ["doc_id", "start"])
    return packed_df.select(*packed_df.drop("loss_tokens").columns, "loss_tokens")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on the documents table."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into sequences with limits on tokens, segments and loss tokens.

    A conversation that exceeds a limit is split, with one row per chunk.
    """
    turns_df = read_table(spark, data_dir, "conversations")
    tokenizer_path = bpe.resolve_tokenizer_path(BPE_TOKENIZER)
    chunks_df = packing.chunk_conversations(
        turns_df, tokenizer_path, CONVERSATION_LIMITS
    )
    packed_df = packing.pack(chunks_df, ["conv_id", "start"], CONVERSATION_LIMITS)
    return packed_df.select(*packed_df.drop("start").columns, "start")


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(texts_df, bpe.resolve_tokenizer_path(BPE_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return removal counts and a digest of what remains."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(texts_df).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = token_counts.read_word_pieces(
        bpe.resolve_tokenizer_path(WORD_PIECE_MODEL)
    )
    return token_counts.count_tokens(texts_df, vocabulary)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    clusters_df = simhash.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `SITE_RULES`, falling back to `URL_BLOCKLIST_RULES`.

    Hosts and paths are not normalized, so each verdict can be verified from the output columns.
    """
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        urls_df, SITE_RULES, URL_BLOCKLIST_RULES, normalize=False
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of every 20th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(vectors_df, queries_df).withColumnRenamed(
        "neighbour_id", "vec_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity under corpus-trained models, and quality flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluated_df = quality.evaluate_quality(docs)
    detail_cols = ["lang", "perplexity", "min_perplexity", "max_perplexity"]
    return evaluated_df.select(*evaluated_df.drop(*detail_cols).columns, *detail_cols)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or log a warning and return the public fallback key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates use a public key.", SURROGATE_KEY_CONF
        )
    return key or FALLBACK_SURROGATE_KEY


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document and report the types and number of PII mentions replaced."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_df = pii.pseudonymize_pii(texts_df, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_replaced", size("pii_kinds").cast("long"))
