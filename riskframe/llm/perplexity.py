"""Score documents with a `LanguageModel` and compute per-language perplexity outlier bounds.

The model grows with the corpus, so it is never collected in full. Only a bounded set of frequent
n-grams is broadcast, which covers nearly every position. The remaining n-grams are shuffled to the
model's shards for lookup.

Perplexity is normalized per word even though the model predicts bytes. Per-byte normalization
would mask decorative characters that are common in the corpus, since they add bytes as well as
loss. Per word, they only add loss.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    concat_ws,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    xxhash64,
)

from riskframe.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    to_utf8_bytes,
)
from riskframe.llm.keyed import ROW_KEY, ROW_KEY_SCHEMA, lookup_partition_count, row_key
from riskframe.llm.kneser_ney import (
    HashArrays,
    LanguageModel,
    slice_by_subcorpus,
    extract_byte_ngrams,
    hash_ngrams,
    compute_shard_ids,
    subcorpus,
)
from riskframe.llm.words import count_alphanumeric_runs, sum_by_offsets
from riskframe.sources.workspace import materialize

LOOKUPS_PER_GROUP = 4_000_000

# Count at least one word per this many bytes, so scripts without spaces get a usable word count.
MAX_WORD_BYTES = 24

IQR_MULTIPLIER = 3.0
MIN_RATIO = 1.1
BINS_PER_NAT = 1_000

_PARTIAL_SUMS_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, subcorpus string, log_probability double, n_words double"
)


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the ``lang`` and per-word ``perplexity`` for each `ROW_KEY` (id, text and language).

    Words are alphanumeric runs, and the end of the text counts as one extra word. Documents in a
    language missing from the model are omitted. With a pooled model, ``lang`` is always empty.
    """
    scoring_subcorpus = subcorpus(
        text_col, None if model.pooled else lang_col, model.n_folds, shift=1
    )
    texts = docs.select(
        *row_key(id_col, text_col, lang_col),
        scoring_subcorpus,
        to_utf8_bytes(text_col).alias("text"),
    )
    partial_scores = materialize(_score_frequent_ngrams(texts, model))
    frequent_sums = partial_scores.filter("shard IS NULL").drop("shard", "grams")
    sums = frequent_sums.unionByName(
        _score_sharded_ngrams(partial_scores.filter("shard IS NOT NULL"), model)
    )
    mean_loss = -F.sum("log_probability") / F.sum("n_words")
    lang = expr("substring(subcorpus, 2) AS lang")
    return sums.groupBy(*ROW_KEY, lang).agg(exp(mean_loss).alias("perplexity"))


def _count_words(texts: pa.Array) -> list[float]:
    return [
        max(count_alphanumeric_runs(text) + 1, len(text) / MAX_WORD_BYTES)
        for text in texts.to_pylist()
    ]


def _score_frequent_ngrams(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text's frequent n-grams using a broadcast lookup table.

    Emits one row per text with its word count and partial log-probability, plus one row per text
    and ``shard`` with the ``grams`` that still need to be looked up.
    """
    order = model.order
    buffers_by_subcorpus = defaultdict(list)
    for name, buffer in model.shards.select("subcorpus", "frequent").collect():
        buffers_by_subcorpus[name].append(buffer)
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        {
            name: (HashArrays.unpack(buffers), len(buffers))
            for name, buffers in buffers_by_subcorpus.items()
        }
    )

    def score_batch(
        batch: pa.RecordBatch, frequent_entries: HashArrays, n_shards: int
    ) -> Iterator[Sequence]:
        ngrams, offsets = extract_byte_ngrams(batch["text"], order)
        dict_encoded = pa.array(ngrams).dictionary_encode()
        keys = batch.drop_columns("text")
        lookup_result = frequent_entries.look_up(
            hash_ngrams(dict_encoded.dictionary.to_numpy(), order)
        )
        found, log_probs = (
            column[dict_encoded.indices.to_numpy()] for column in lookup_result
        )
        nulls = [pa.nulls(len(batch))] * 2
        yield [
            *keys.columns,
            sum_by_offsets(log_probs, offsets),
            _count_words(batch["text"]),
            *nulls,
        ]

        rare_indices = np.flatnonzero(~found)
        rare_indices = rare_indices[
            np.argsort(compute_shard_ids(ngrams[rare_indices], n_shards), kind="stable")
        ]
        rare_ngrams = ngrams[rare_indices].view(np.int64)
        rows = offsets.searchsorted(rare_indices, "right") - 1
        shard_ids = compute_shard_ids(rare_ngrams, n_shards)
        run_starts = find_run_starts(shard_ids, rows)
        ngram_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(rare_indices)), rare_ngrams
        )
        yield [
            *keys.take(rows[run_starts]).columns,
            *[pa.nulls(len(run_starts))] * 2,
            shard_ids[run_starts],
            ngram_lists,
        ]

    def score_batches(batches: Batches) -> Iterator[Sequence]:
        for name, batch in slice_by_subcorpus(batches):
            if name in broadcast_tables.value:
                yield from score_batch(batch, *broadcast_tables.value[name])

    return map_batches(
        texts, score_batches, f"{_PARTIAL_SUMS_SCHEMA}, shard long, grams array<long>"
    )


def _score_sharded_ngrams(lookups: DataFrame, model: LanguageModel) -> DataFrame:
    """Score n-grams against their shards, salting hot shards to limit the lookups per group."""
    order = model.order

    def score_group(shard_lookups: pa.Table, shard: pa.Table) -> pa.Table:
        ngram_lists = shard_lookups["grams"].combine_chunks()
        lengths = pc.list_value_length(ngram_lists).to_numpy().astype(np.int64)
        ngrams, inverse = np.unique(
            ngram_lists.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        log_probs = HashArrays.unpack(shard["entries"].to_pylist()).log_probabilities(
            ngrams, order
        )
        sums = {
            "log_probability": sum_by_offsets(
                log_probs[inverse], lengths_to_offsets(lengths)
            ),
            "n_words": np.zeros(len(lengths)),
        }
        return pa.table(
            {name: shard_lookups[name] for name in (*ROW_KEY, "subcorpus")} | sums
        )

    shard_cols = ["subcorpus", "shard"]
    required_replicas = ceil(F.sum(size("grams")) / LOOKUPS_PER_GROUP).alias("n_copies")
    n_replicas = lookup_partition_count(
        lookups.groupBy(*shard_cols).agg(required_replicas),
        concat_ws(" ", *shard_cols),
        "n_copies",
    )
    salt = pmod(xxhash64(*ROW_KEY), n_replicas).alias("copy")
    all_salts = explode(sequence(lit(0), n_replicas - 1)).alias("copy")
    salted_lookups = lookups.select(*ROW_KEY, *shard_cols, salt, "grams")
    replicated_shards = model.shards.select(*shard_cols, all_salts, "entries")
    cogrouped = salted_lookups.groupBy(*shard_cols, "copy").cogroup(
        replicated_shards.groupBy(*shard_cols, "copy")
    )
    return cogrouped.applyInArrow(score_group, _PARTIAL_SUMS_SCHEMA)


def with_perplexity_bounds(
    scores: DataFrame,
    reference_docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Add per-language ``min_perplexity`` and ``max_perplexity`` to `compute_perplexities` output.

    The bounds are Tukey's fences on log-perplexity: ``iqr_multiplier`` interquartile ranges beyond
    the quartiles, and at least a factor of ``min_ratio``. Unlike percentile cutoffs, they reject
    nothing in a clean corpus. The quartiles come from a fine-grained histogram over
    ``reference_docs``, which holds each document's `ROW_KEY` and text ``digest``. Duplicate texts
    are counted once, so they do not skew the bounds. All rows of ``scores`` are kept; the bounds
    are null for languages with no reference documents.
    """
    binned_scores = (
        scores.join(reference_docs.distinct().hint("shuffle_hash"), ROW_KEY)
        .groupBy("lang", "digest")
        .agg(F.round(log(F.min("perplexity")) * BINS_PER_NAT).alias("bin"))
    )
    histogram = binned_scores.groupBy("lang", "bin").count()
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )
    q1, q3 = (
        expr(f"min(if(reached >= {quantile}, bin, NULL))") / BINS_PER_NAT
        for quantile in (0.25, 0.75)
    )
    margin = greatest(iqr_multiplier * (q3 - q1), lit(math.log(min_ratio)))
    bounds = (
        histogram.withColumn("reached", cdf)
        .groupBy("lang")
        .agg(
            exp(q1 - margin).alias("min_perplexity"),
            exp(q3 + margin).alias("max_perplexity"),
        )
    )
    return scores.join(broadcast(materialize(bounds)), "lang", "left")
