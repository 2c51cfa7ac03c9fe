"""Quality filtering of documents that are short, repetitive, or outliers for their language.

Per-word perplexity under the language's n-gram model is bounded on both sides. High perplexity
indicates gibberish, keyword lists, symbol-heavy text or a mislabelled language; low perplexity
indicates boilerplate or padding. The bounds are derived from the interquartile range of each
language's distinct texts that are neither short nor repetitive. If about a quarter or more of those
are junk or near-duplicates of one text, pass a model trained on trusted text and fixed bounds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, try_element_at, xxhash64

from riskframe.functions.literals import typed_literal, quoted
from riskframe.llm import kneser_ney, perplexity
from riskframe.llm.batches import append_columns, expand_ranges, to_utf8_bytes
from riskframe.llm.keyed import ROW_KEY, join_results, row_key, unique_column_name
from riskframe.llm.words import (
    CONTINUATION_BYTES,
    WHITESPACE_BYTES,
    split_words,
    sum_by_offsets,
)
from riskframe.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` overrides the learned perplexity bounds per language."""

    min_words: int = 50
    max_repeated_percent: int = 50
    fence: float = perplexity.IQR_MULTIPLIER
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in that text."""
    n_trigrams = np.maximum(np.diff(offsets) - 2, 0)
    starts = expand_ranges(offsets[:-1], n_trigrams)
    text_ids = np.repeat(np.arange(len(n_trigrams)), n_trigrams)
    word_ids = _dictionary_encode(words)
    prefix_ids = _dictionary_encode(text_ids << 32 | word_ids[starts])
    suffix_ids = _dictionary_encode(word_ids[starts + 1] << 32 | word_ids[starts + 2])
    trigram_ids = _dictionary_encode(prefix_ids << 32 | suffix_ids)
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return sum_by_offsets(is_covered, offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_text_counts(texts: pa.Array) -> Sequence:
    words, offsets = split_words(texts)
    raw_texts = texts.to_pylist()
    return [
        np.diff(offsets),
        [
            len(text.translate(None, WHITESPACE_BYTES + CONTINUATION_BYTES))
            for text in raw_texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        _count_repeated_words(words, offsets),
    ]


def _evaluate_quality_with_key(
    docs: DataFrame,
    rules: QualityRules,
    model: kneser_ney.LanguageModel | None,
    *columns: str,
) -> tuple[DataFrame, str]:
    """Return the `evaluate_quality` result with an extra row key column, and that column's name."""
    _, text_col, lang_col = columns
    key_col = unique_column_name(docs, "row_key")
    digest = xxhash64(to_utf8_bytes(text_col)).alias("digest")
    lang = kneser_ney.language_or_default(lang_col).alias("lang")
    keyed_df = docs.withColumn(key_col, struct(*row_key(*columns), digest, lang))
    counts_df = append_columns(
        keyed_df,
        [to_utf8_bytes(text_col)],
        _compute_text_counts,
        COUNTS_SCHEMA,
        drop=[text_col],
    )
    counts_df = materialize(counts_df)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    reference_df = counts_df.filter(~base_failed).select(f"{key_col}.*").drop("lang")

    def score_with_bounds(language_model: kneser_ney.LanguageModel) -> DataFrame:
        scores_df = materialize(
            perplexity.compute_perplexities(docs, language_model, *columns)
        )
        return perplexity.with_perplexity_bounds(
            scores_df, reference_df, rules.fence
        ).drop("lang")

    train_model = partial(kneser_ney.train, docs, text_col=text_col, n_folds=2)
    perplexity_df = score_with_bounds(model or train_model(lang_col=lang_col))
    keys_df = counts_df.select(f"{key_col}.*").select(*ROW_KEY).distinct()
    unscored_df = keys_df.join(perplexity_df.hint("shuffle_hash"), ROW_KEY, "left_anti")
    if unscored_df.count():
        fallback_df = score_with_bounds(train_model(lang_col=None))
        perplexity_df = perplexity_df.unionByName(
            fallback_df.join(unscored_df.hint("shuffle_hash"), ROW_KEY)
        )

    key = col(key_col)
    fixed_bounds = try_element_at(
        typed_literal(dict(rules.bands), "map<string, array<double>>"), key["lang"]
    )
    bound_cols = enumerate(("min_perplexity", "max_perplexity"))
    scored_df = join_results(
        counts_df, [key[name] for name in ROW_KEY], perplexity_df
    ).withColumns(
        {name: coalesce(fixed_bounds[index], name) for index, name in bound_cols}
    )
    in_bounds = expr(
        "coalesce(perplexity BETWEEN min_perplexity AND max_perplexity, true)"
    )
    return (
        scored_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & in_bounds}
        ),
        key_col,
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.LanguageModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Replace the text column with full-text counts, ``perplexity`` and its bounds, and two flags.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` is true if a document
    is too short or repetitive; ``kept`` is true if it is neither and its perplexity is within the
    bounds, inclusive. Without a ``model``, all of ``docs`` are split into two folds, and each fold
    is scored by models trained on the other.

    A document with no model for its language falls back to a model trained on all languages in the
    other fold. Its bounds are learned from the texts of all languages, scored the same way, which
    requires a second pass. Perplexity is null only if that entire fold is empty, in which case
    ``kept`` depends on the counts alone.

    Null text is treated as empty, and so is too short. A null language is treated as a separate
    language. Duplicate rows are preserved and get the same result. IDs may be null or duplicated.
    Empty input produces empty output.
    """
    evaluated_df, key_col = _evaluate_quality_with_key(
        docs, rules, model, id_col, text_col, lang_col
    )
    return evaluated_df.drop(key_col)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.LanguageModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the input rows that `evaluate_quality` marks as ``kept``, unchanged."""
    projected_df = docs.select(
        *map(quoted, dict.fromkeys([id_col, text_col, lang_col]))
    )
    evaluated_df, key_col = _evaluate_quality_with_key(
        projected_df, rules, model, id_col, text_col, lang_col
    )
    rejected_df = (
        evaluated_df.filter("NOT kept").select(f"{key_col}.*").select(*ROW_KEY)
    )
    return join_results(
        docs, row_key(id_col, text_col, lang_col), rejected_df, "left_anti"
    )
