"""Test that sequence packing places every token once, within all three limits and with little padding."""

import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from riskframe.llm import bpe, packing, queries
from riskframe.llm.packing import SequenceLimits
from tests.helpers import create_df, from_pandas, to_pandas, collect_sorted_tuples
from tests.llm import corpora

TURN_SCHEMA = "conv_id long, turn int, role string, text string"


def assert_within_limits(packed: pd.DataFrame, limits: SequenceLimits) -> None:
    for _, group in packed.sort_values(["offset", "length"]).groupby("sequence_id"):
        assert (
            group["offset"].tolist()
            == (group["length"].cumsum() - group["length"]).tolist()
        )
        assert set(group["sequence_tokens"]) == {group["length"].sum()}
        assert group["length"].sum() <= limits.tokens and len(group) <= limits.segments
        assert group["loss_tokens"].sum() <= limits.loss_tokens


def test_bin_pack_pairs_examples_with_complementary_demands():
    demands = np.array([[50, 1, 45], [50, 1, 45], [50, 1, 5], [50, 1, 5]])
    sequence_ids, offsets = packing.bin_pack(
        demands, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 50, 50]


def test_respects_all_limits_across_multiple_pools(spark):
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=256)
    lengths = rng.integers(1, 200, 4_000)
    examples_pdf = pd.DataFrame(
        {
            "key": range(4_000),
            "length": lengths,
            "loss_tokens": rng.integers(0, lengths),
        }
    )
    examples = from_pandas(spark, examples_pdf)
    packed = to_pandas(packing.pack(examples, ["key"], limits, pool_size=1_000), "key")
    assert packed.index.tolist() == list(range(4_000))
    assert_within_limits(packed, limits)
    assert packed["sequence_id"].nunique() <= 1.08 * lengths.sum() / limits.tokens
    repacked = packing.pack(examples.repartition(2), ["key"], limits, pool_size=1_000)
    assert to_pandas(repacked, "key").equals(packed)


def test_handles_null_and_oversized_token_counts(spark):
    rows = (1, None, None), (2, 4_000, 0), (None, 5, 3_000), (3, 7, -1)
    packed = packing.pack(
        create_df(spark, "key long, length long, loss_tokens long", *rows), ["key"]
    )
    assert collect_sorted_tuples(packed.select("key", "sequence_tokens")) == [
        (None, None),
        (1, 7),
        (2, None),
        (3, 7),
    ]


def test_packs_edge_case_documents_into_padded_sequences(spark):
    path = bpe.resolve_tokenizer_path(queries.BPE_TOKENIZER)
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    packed = packing.pack(
        packing.chunk_documents(docs, path, end_id=1), ["doc_id", "start"]
    )
    chunks = packed.collect()
    corpora.assert_conflicting_columns_preserved(chunks)
    assert_within_limits(to_pandas(packed), SequenceLimits())
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in rows], False, False
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert all(
        len(ids).bit_count() == 1 and len(ids) <= 4 * 2048 for ids in sequences.values()
    )
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in chunks
    )
    assert not queries.build_packing_plan(docs.limit(0)).count()


def test_only_assistant_turns_count_as_loss_tokens(spark):
    # The turns are synthetic.
    turns = (
        (1, "user", "hello there"),
        (1, "assistant", "good day to you"),
        (2, None, None),
    )
    turns_df = create_df(spark, "conv_id long, role string, text string", *turns)
    examples = packing.build_conversation_examples(
        turns_df, bpe.resolve_tokenizer_path(queries.BPE_TOKENIZER)
    )
    assert collect_sorted_tuples(examples) == [(1, 8, 5), (2, 1, 0)]


def test_conversations_are_split_at_turn_boundaries_where_possible(spark):
    # The turns are synthetic. Each has one token per word plus an end-of-turn token.
    turn_specs = [
        (1, "user", 6),
        (1, "assistant", 5),
        (1, "user", 5),
        (1, "assistant", 2),
    ]
    turn_specs += [
        (2, "user", 3),
        (2, "assistant", 14),
        (None, None, 21),
        (3, "user", 10),
    ]
    turns = [
        (conv_id, n, role, " a" * (n_tokens - 1))
        for n, (conv_id, role, n_tokens) in enumerate(turn_specs)
    ]
    turns_df = create_df(spark, TURN_SCHEMA, *reversed(turns)).repartition(3)
    path = bpe.resolve_tokenizer_path(queries.BPE_TOKENIZER)
    limits = SequenceLimits(tokens=10, loss_tokens=6)
    assert collect_sorted_tuples(
        packing.chunk_conversations(turns_df, path, limits)
    ) == [
        *[(None, 0, 10, 0), (None, 10, 10, 0), (None, 20, 1, 0)],
        *[(1, 0, 6, 0), (1, 6, 10, 5), (1, 16, 2, 2)],
        *[(2, 0, 9, 6), (2, 9, 6, 6), (2, 15, 2, 2)],
        (3, 0, 10, 0),
    ]
    assert not packing.chunk_conversations(turns_df.limit(0), path).count()


def test_oversized_conversations_are_packed_without_dropping_tokens(spark, tmp_path):
    # Synthetic turns: a long multi-turn conversation, one long response and a short prompt.
    turns = [(1, n, ("user", "assistant")[n % 2], " a" * 999) for n in range(20)]
    turns += [(2, 0, "assistant", " a" * 6_999), (3, 0, "user", " a" * 9)]
    create_df(spark, TURN_SCHEMA, *turns).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    packed = to_pandas(queries.packed_conversations(spark, str(tmp_path)))
    assert packed.loc[packed["sequence_id"].notna(), "length"].sum() == 27_010
    assert_within_limits(packed, queries.CONVERSATION_LIMITS)
    totals = packed.groupby("conv_id")[["length", "loss_tokens"]].sum()
    assert totals.to_numpy().tolist() == [[20_000, 10_000], [7_000, 7_000], [10, 0]]


def test_packs_sample_conversations_within_limits(spark, medium_dir):
    packed = to_pandas(queries.packed_conversations(spark, medium_dir))
    assert (
        len(packed)
        == pd.read_parquet(f"{medium_dir}/conversations.parquet").conv_id.nunique()
    )
    assert packed["sequence_id"].notna().all()
    assert_within_limits(packed, queries.CONVERSATION_LIMITS)


def test_packs_sample_documents_losslessly_with_little_padding(spark, medium_dir):
    packed = to_pandas(queries.packed_documents(spark, medium_dir))
    assert_within_limits(packed, SequenceLimits())
    assert packed["length"].sum() >= 0.99 * 2048 * packed["sequence_id"].nunique()
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.BPE_TOKENIZER))
    chunks_by_doc = packed.sort_values("start").groupby("doc_id")
    for doc_id, encoding in zip(
        docs.doc_id, reference.encode_batch(list(docs.text), False, False)
    ):
        ids = np.array([*encoding.ids, 1], "<u4")
        tokens_covered = 0
        for chunk in chunks_by_doc.get_group(doc_id).itertuples():
            assert (chunk.start, chunk.doc_tokens) == (tokens_covered, len(ids))
            tokens_covered += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                ids[chunk.start : tokens_covered].tobytes()
            )
        assert tokens_covered == len(ids)
