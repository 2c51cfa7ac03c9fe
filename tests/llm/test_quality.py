"""Test the Kneser-Ney model against a reference implementation, and the quality filters."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import kneser_ney, quality, queries
from riskframe.llm.keyed import join_results, row_key
from riskframe.llm.perplexity import compute_perplexities
from riskframe.sources.tables import read_table
from tests.helpers import to_pandas
from tests.llm import corpora

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = {order: Counter(gram for text in texts for gram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(gram[1:] for gram in counts[length + 1])
        self.following = defaultdict(dict)
        for gram_counts in counts.values():
            count_of_counts = Counter(gram_counts.values())
            for gram, n in gram_counts.items():
                self.following[gram[:-1]][gram[-1]] = n, self.discount(
                    min(n, 3), count_of_counts
                )

    @staticmethod
    def discount(n: int, count_of_counts: Counter) -> float:
        if not (count_of_counts[n] and count_of_counts[1]):
            return n / 2
        estimate = (
            n
            - (n + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[n + 1]
            / count_of_counts[n]
        )
        return estimate if 0 < estimate < n else n / 2

    def grams(self, text: str) -> list[bytes]:
        data = b"\xff" * (self.order - 1) + text.encode() + b"\xfe"
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, gram: bytes) -> float:
        lower_order_prob = self.probability(gram[1:]) if len(gram) > 1 else 1 / 256
        if not (successors := self.following.get(gram[:-1])):
            return lower_order_prob
        n, discount = successors.get(gram[-1], (0, 0))
        total, total_discount = map(sum, zip(*successors.values()))
        return (n - discount + total_discount * lower_order_prob) / total

    def perplexity(self, text: str) -> float:
        loss = -sum(math.log(self.probability(gram)) for gram in self.grams(text))
        return math.exp(
            loss / max(len(re.findall(r"[^\W_]+", text)) + 1, len(text.encode()) / 24)
        )


def plain_counts(text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize(("order", "max_frequent"), [(2, 0), (5, 300), (5, 1_000_000)])
def test_perplexity_matches_reference_for_any_broadcast_size(
    spark, monkeypatch, order, max_frequent
):
    monkeypatch.setattr("riskframe.llm.perplexity.LOOKUPS_PER_GROUP", 40)
    train_texts = {
        "xx": [corpora.generate_text(n, 60) for n in range(25)] + ["", "a"],
        None: [corpora.generate_text(n, 40, "pqrs") for n in range(9)],
    }
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = kneser_ney.train(
        corpora.create_documents_df(spark, rows),
        order,
        grams_per_shard=500,
        max_frequent=max_frequent,
    )
    assert sum(len(row.frequent) for row in model.shards.collect()) <= 12 * max_frequent
    texts = train_texts["xx"][0], corpora.generate_text(99, 80), "Unseen 漢字 kalo", ""
    texts += "kalo | mi$$$ • «né» 🙂 12,5", "漢字" * 40, "#" * 100
    eval_df = corpora.create_documents_df(
        spark, [(1, text, lang) for text in texts for lang in (*train_texts, "new")]
    )
    reference_models = {
        lang: ReferenceNgramModel(lang_texts, order)
        for lang, lang_texts in train_texts.items()
    }
    scores = compute_perplexities(eval_df, model).drop("lang")
    actual = join_results(eval_df, row_key("doc_id", "text", "lang"), scores).collect()
    expected = [
        reference_models[r.lang].perplexity(r.text) if r.lang != "new" else 0
        for r in actual
    ]
    assert [row.perplexity or 0 for row in actual] == pytest.approx(expected, rel=1e-5)

    shards = model.shards.where("subcorpus = '0xx'").collect()
    arrays = kneser_ney.HashArrays.unpack(shard.entries for shard in shards)
    for context in (b"kalo", b"zzka", b"????"):
        grams = np.arange(256, dtype=np.uint64) | int.from_bytes(context) << 8
        assert np.exp(arrays.log_probabilities(grams, order)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_edge_case_rows_and_both_perplexity_bounds(spark):
    # Synthetic data: one text in the wrong language, and padding texts with no repeated trigram.
    foreign_text = corpora.generate_text(0, 80, "bfghjqwxyz")
    padding_rows = [
        (doc_id, " ".join("=" * (doc_id + n) for n in range(80)), "xx")
        for doc_id in range(51, 57)
    ]
    clean_rows = [
        (100 + n, corpora.generate_text(100 + n, 300), "xx") for n in range(60)
    ]
    rows = [
        *corpora.make_edge_case_rows(),
        *clean_rows,
        (50, foreign_text, "xx"),
        *padding_rows,
    ]
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    model = kneser_ney.train(docs, n_folds=2)
    results = quality.evaluate_quality(docs, model=model).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in results
    ) == Counter((row[0], *plain_counts(row[1])) for row in rows)
    corpora.assert_conflicting_columns_preserved(results)
    outliers = {row.doc_id: row for row in results if not (row.kept or row.base_failed)}
    assert set(outliers) == set(range(50, 57))
    assert not any(row.kept and row.base_failed for row in results)
    assert outliers[50].perplexity > outliers[50].max_perplexity
    assert outliers[51].perplexity < outliers[51].min_perplexity

    no_lower_limit = quality.QualityRules(
        bands={"xx": (0.0, outliers[50].max_perplexity)}
    )
    filtered_df = quality.filter_by_quality(docs, no_lower_limit, model)
    assert filtered_df.columns == docs.columns
    expected = [
        row.doc_id for row in results if row.kept or row.doc_id in range(51, 57)
    ]
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(expected)


def make_clean_rows() -> list[tuple]:
    return [(n, corpora.generate_text(100 + n, 300), "xx") for n in range(60)]


def compute_quality_results(spark, rows: list[tuple]) -> pd.DataFrame:
    return to_pandas(
        quality.evaluate_quality(corpora.create_documents_df(spark, rows)), "doc_id"
    )


def test_duplicate_texts_do_not_change_perplexity_or_bounds(spark):
    rows = make_clean_rows() + [
        (60 + n, corpora.generate_text(n, 300, "pqrstu"), "yy") for n in range(340)
    ]
    duplicates = [(1_000 + n, rows[0][1], "xx") for n in range(200)]
    baseline = compute_quality_results(spark, rows)
    with_duplicates = compute_quality_results(spark, rows + duplicates)
    assert (
        len(with_duplicates) == 600
        and with_duplicates.loc[with_duplicates["lang"] == "xx", "kept"].all()
    )
    metric_columns = ["perplexity", "min_perplexity", "max_perplexity"]
    assert np.allclose(
        with_duplicates.loc[baseline.index, metric_columns], baseline[metric_columns]
    )


@pytest.mark.parametrize("max_digests", [0, 10])
def test_training_deduplicates_texts_per_language(spark, monkeypatch, max_digests):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_DIGESTS", max_digests)
    texts = [corpora.generate_text(n, 60) for n in range(5)]
    rows = [(0, text, lang) for text in texts + texts[:1] * 9 for lang in ("xx", "yy")]
    model = kneser_ney.train(corpora.create_documents_df(spark, rows))
    scores = compute_perplexities(
        corpora.create_documents_df(spark, rows[:2]), model
    ).collect()
    expected = ReferenceNgramModel(texts, model.order).perplexity(texts[0])
    assert [row.perplexity for row in scores] == pytest.approx([expected] * 2, rel=1e-5)


def test_short_texts_and_duplicated_junk_do_not_widen_perplexity_bounds(spark):
    # Synthetic gibberish: one unique text, one heavily duplicated text, and short fragments.
    alphabet = "bfghjqwxyz"
    junk_rows = [
        (100 + n, corpora.generate_text(min(n, 1), 80, alphabet), "xx")
        for n in range(50)
    ]
    short_texts = [
        None,
        "",
        *(corpora.generate_text(n, 9, alphabet) for n in range(40)),
    ]
    short_rows = [(200 + n, text, "xx") for n, text in enumerate(short_texts)]
    short_only_lang_rows = [(300 + n, text, "yy") for n, text in enumerate(short_texts)]
    results = compute_quality_results(
        spark, make_clean_rows() + junk_rows + short_rows + short_only_lang_rows
    )
    assert results.index[results["kept"]].tolist() == list(range(60))
    assert len(results) == 194 and results["perplexity"].notna().all()
    assert (
        results.loc[results["lang"] == "xx", "max_perplexity"].nunique(dropna=False)
        == 1
    )


def test_single_fold_languages_fall_back_to_all_language_model(spark):
    # Synthetic data: duplicated gibberish under two language labels, and a clean text under a third.
    gibberish = corpora.generate_text(0, 80, "bfghjqwxyz")
    junk_rows = [(100 + n, gibberish, lang) for n, lang in enumerate(["zz", None] * 40)]
    results = compute_quality_results(
        spark,
        [*make_clean_rows(), (60, corpora.generate_text(60, 300), "rare"), *junk_rows],
    )
    assert len(results) == 141 and results["perplexity"].notna().all()
    assert results.index[results["kept"]].tolist() == list(range(61))


def test_empty_input(spark):
    assert not quality.evaluate_quality(
        corpora.create_documents_df(spark, [])
    ).collect()


def compute_retention_by_label(results: pd.DataFrame, data_dir: str) -> pd.Series:
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")[
        "quality"
    ]
    return results.loc[~results["base_failed"], "kept"].groupby(labels).mean()


def test_models_trained_on_sample_documents_reject_junk(spark, large_dir):
    results = to_pandas(queries.quality_verdicts(spark, large_dir), "doc_id")
    docs = pd.read_parquet(f"{large_dir}/documents.parquet").sort_values("doc_id")
    assert list(results[COUNT_COLUMNS].itertuples(index=False, name=None)) == list(
        map(plain_counts, docs.text)
    )
    rejection_rate = 1 - compute_retention_by_label(results, large_dir)
    assert rejection_rate[1] <= 0.01 and rejection_rate[0] >= 0.95


def test_model_trained_on_trusted_text_rejects_most_held_out_junk(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    trusted_df = docs.join(labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    results_df = quality.evaluate_quality(
        docs.where("doc_id % 2 = 1"), model=kneser_ney.train(trusted_df)
    )
    retention_rate = compute_retention_by_label(
        to_pandas(results_df, "doc_id"), large_dir
    )
    assert retention_rate[1] >= 0.97 and retention_rate[0] <= 0.05
