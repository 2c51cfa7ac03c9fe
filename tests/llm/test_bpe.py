"""Test BPE encoding and decoding against the tokenizers library, and backtracking against naive BPE."""

import json
from collections import Counter
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import bpe, queries, words
from riskframe.llm.merges import MergeTable
from tests.helpers import create_df
from tests.llm import corpora

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(p), i)
        for i, p in enumerate(zip(tokens, tokens[1:]))
        if p in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = ["".join(tokens[index : index + 2])]
    return tokens


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=14),
    st.text("ab", max_size=30),
)
def test_backtracking_matches_naive_bpe(index_pairs, word):
    tokens, merges = ["a", "b"], []
    for left, right in index_pairs:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    table = MergeTable("ab", merges)
    assert [table.spellings[rank] for rank in table.encode(word)] == apply_bpe_merges(
        word, merges
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_matches_reference_for_unicode_and_special_tokens(name, monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 50_000)
    path = bpe.resolve_tokenizer_path(name)
    encoder = bpe.Encoder(bpe.read_tokenizer(path))
    reference = Tokenizer.from_file(path)
    characters = map(
        chr, [*range(0x500), *range(0x1E00, 0x2200, 3), *range(0x1F600, 0x1F610)]
    )
    plain_texts = [f"a{c}B,{c}{c} {c}'S!'t x={c}" for c in characters]
    special_texts = [
        "a<|endoftext|>b",
        "<|ENDOFTEXT|>",
        "!<|startoftext|><|endoftext|>!",
    ]
    for texts in (plain_texts, special_texts, special_texts[1:2], plain_texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(map(str.encode, texts))).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = bpe.resolve_tokenizer_path(name)
    rows = corpora.make_edge_case_rows()
    reference = Tokenizer.from_file(path)
    expected_ids = [
        (row[0], reference.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    encoded = bpe.encode(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows)), path
    )
    assert Counter(str((r.doc_id, r.ids)) for r in encoded.collect()) == Counter(
        map(str, expected_ids)
    )
    decoded = bpe.decode(encoded, path).collect()
    expected = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert Counter((row.doc_id, row.decoded) for row in decoded) == Counter(expected)
    corpora.assert_conflicting_columns_preserved(decoded)


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark, "ids array<int>", (None,), ([],), ([64, None, -1, 99_999, 65],), ([127],)
    )
    decoded = bpe.decode(ids_df, bpe.resolve_tokenizer_path(TOKENIZERS[1]))
    assert [row.decoded for row in decoded.collect()] == ["", "", "ab", "\ufffd"]


def test_round_trip_handles_empty_input(spark):
    assert not bpe.round_trip(
        corpora.create_documents_df(spark, []),
        bpe.resolve_tokenizer_path(TOKENIZERS[0]),
    ).count()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(bpe.read_tokenizer(bpe.resolve_tokenizer_path(TOKENIZERS[0])))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.read_tokenizer(str(tmp_path / "random.json"))


def test_sample_document_digests_match_reference(spark, medium_dir):
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.BPE_TOKENIZER))
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    expected = {
        (
            doc_id,
            len(encoding.ids),
            sha256(" ".join(map(str, encoding.ids)).encode()).hexdigest(),
            sha256(
                reference.decode(encoding.ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, encoding in zip(
            docs.doc_id, reference.encode_batch(list(docs.text), False, False)
        )
    }
    assert (
        set(map(tuple, queries.bpe_round_trips(spark, medium_dir).collect()))
        == expected
    )
