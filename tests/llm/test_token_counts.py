"""Test the automaton's token counts against greedy longest-match WordPiece tokenization."""

from collections import Counter

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from riskframe.llm import bpe, queries
from riskframe.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.llm import corpora

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_tokens_greedy(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return None
        word, count = word[max(map(len, matches)) :], count + 1
    return count


def count_tokens_with_library(pieces: list[str], texts: list[str]) -> list[tuple]:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    model = models.WordPiece(
        vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = tokenizer.encode_batch(texts)
    return [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]


@settings(max_examples=600, deadline=None)
@given(
    VOCABULARY_STRATEGY, VOCABULARY_STRATEGY, st.text("abc", min_size=1, max_size=12)
)
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, word
):
    automaton = LongestMatchAutomaton(
        [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert automaton.count(word) == count_tokens_greedy(
        word, initial_pieces, continuation_pieces
    )


def test_long_word_with_repeated_partial_matches():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 500 + "b"])
    assert automaton.count("a" * 200_000) == 200_000


def test_edge_case_rows(spark):
    pieces = read_word_pieces(bpe.resolve_tokenizer_path(queries.WORD_PIECE_MODEL))
    rows = [row for row in corpora.make_edge_case_rows() if row[0] != 8]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [*rows, (20, "a\U00013000b c", "")])
    )
    actual = count_tokens(docs, pieces).collect()
    expected = zip(
        rows, count_tokens_with_library(pieces, [row[1] or "" for row in rows])
    )
    assert Counter(
        (r.doc_id, r.n_words, r.n_tokens, r.n_unknown) for r in actual
    ) == Counter([*((row[0], *counts) for row, counts in expected), (20, 2, 2, 1)])
    corpora.assert_conflicting_columns_preserved(actual)
    assert not count_tokens(docs.limit(0), pieces).count()
    assert (
        count_tokens(corpora.create_documents_from_texts(spark, [None]), pieces)
        .first()
        .n_tokens
        == 0
    )


def test_sample_documents_match_tokenizers_library(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    counts = count_tokens_with_library(
        read_word_pieces(bpe.resolve_tokenizer_path(queries.WORD_PIECE_MODEL)),
        list(docs.text),
    )
    actual = {
        row[0]: row[1:]
        for row in queries.word_piece_counts(spark, medium_dir).collect()
    }
    assert actual == dict(zip(docs.doc_id, counts))
