"""Pack training examples into sequences under three simultaneous limits.

Each sequence has a maximum number of tokens, segments (examples) and loss tokens, which makes this
a vector bin packing problem. The dot-product heuristic (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011) matches examples to sequences by maximizing the dot product of the example's
demand vector and the sequence's remaining capacity.

Examples are hash-partitioned into pools of a few thousand, and each pool is packed independently.
Only the last sequences of a pool are underfilled, regardless of the size of the corpus or of any
one source in it.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    pmod,
    rpad,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskframe.functions.literals import quoted
from riskframe.llm import bpe
from riskframe.llm.batches import (
    Batches,
    expand_ranges,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
    from_byte_buffer,
    to_utf8_bytes,
    align_batches_to_groups,
)
from riskframe.llm.words import WORD_SLICE_BYTES
from riskframe.sources.workspace import materialize

POOL_SIZE = 8_192
CHUNKS_PER_BATCH = 10_000
PLACEMENT_SCHEMA = "sequence_id long, offset long, sequence_tokens long"
CHUNK_SCHEMA = "start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}.")


def bin_pack(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence and token offset to each (tokens, 1, loss tokens) row within the limits.

    Bin-centric packing fills one sequence at a time and works well with one binding limit. With
    several, it can leave only small examples for the end, which then hit the segment limit. If it
    ends up more than 1% above the lower bound on the sequence count, item-centric packing is also
    run, starting with that many open sequences, and the better result is returned.
    """
    capacity = np.array(astuple(limits))
    # Weight each dimension by its mean demand, so that the most constrained one dominates.
    weights = demands.mean(axis=0) / capacity.astype(float) ** 3
    min_sequences = math.ceil((demands.sum(axis=0) / capacity).max())
    packings = [_pack_bin_centric(demands, capacity, weights)]
    if packings[0][0].max() > 1.01 * min_sequences:
        packings.append(_pack_item_centric(demands, capacity, weights, min_sequences))
    return min(packings, key=lambda packing: packing[0].max())


def _pack_item_centric(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray, n_open: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each example, largest first, to the feasible sequence with the highest dot product."""
    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    remaining = np.repeat(capacity[:, None], len(demands), axis=1)
    weighted_demands = demands * weights
    for row in np.argsort(-weighted_demands @ capacity, kind="stable"):
        fits = (remaining[:, :n_open] >= demands[row, :, None]).all(axis=0)
        if fits.any():
            best = np.where(
                fits, weighted_demands[row] @ remaining[:, :n_open], -1
            ).argmax()
        else:
            best, n_open = n_open, n_open + 1
        sequence_ids[row], offsets[row] = best, capacity[0] - remaining[0, best]
        remaining[:, best] -= demands[row]
    return sequence_ids, offsets


def _pack_bin_centric(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fill one sequence at a time by highest dot product, scoring each distinct demand only once."""
    order = np.lexsort(demands.T[::-1])
    run_starts = find_run_starts(*demands[order].T)
    pending_rows = [rows[::-1].tolist() for rows in np.split(order, run_starts[1:])]
    unique_demands = demands[order[run_starts]]
    tokens = unique_demands[:, 0].copy()
    loss_tokens = unique_demands[:, 2].copy()
    weighted_demands = unique_demands * weights

    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    sequence_id = 0
    remaining = capacity.copy()
    n_pending = len(demands)
    while n_pending:
        candidates = np.flatnonzero(
            loss_tokens[: tokens.searchsorted(remaining[0], "right")] <= remaining[2]
        )
        if not (remaining[1] and len(candidates)):
            sequence_id = sequence_id + 1
            remaining = capacity.copy()
            continue
        best = candidates[
            (weighted_demands.take(candidates, axis=0) @ remaining).argmax()
        ]
        row = pending_rows[best].pop()
        sequence_ids[row], offsets[row] = sequence_id, capacity[0] - remaining[0]
        remaining -= unique_demands[best]
        n_pending -= 1
        if not pending_rows[best]:
            loss_tokens[best] = capacity[2] + 1
    return sequence_ids, offsets


def pack(
    examples: DataFrame,
    key_cols: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    tokens_col: str = "length",
    loss_col: str = "loss_tokens",
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack examples into sequences, adding ``sequence_id``, ``offset`` and ``sequence_tokens``.

    Offsets are contiguous from 0. Sequence ids are unique but not consecutive. The result does not
    depend on input order or partitioning. Null or negative counts are treated as 0. An example
    that exceeds a limit on its own is kept, with null placement columns. Duplicate rows are placed
    separately; ``key_cols`` should be nearly unique, since equal rows hash to the same pool.
    """
    placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
    passthrough_schema = examples.drop(*placement_schema.names).schema
    tokens, loss_tokens = (
        greatest(quoted(name), lit(0)).cast("long") for name in (tokens_col, loss_col)
    )
    hashed_examples = materialize(
        examples.select(
            xxhash64(*map(quoted, key_cols), tokens, loss_tokens).alias("ticket"),
            tokens.alias("tokens"),
            loss_tokens.alias("loss"),
            struct(*map(quoted, passthrough_schema.names)).alias("example"),
        )
    )
    n_pools = max(1, math.ceil(hashed_examples.count() / pool_size))

    def pack_pool(pool: pa.RecordBatch) -> Sequence:
        lengths = pool["tokens"].to_numpy()
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), pool["loss"].to_numpy()]
        )
        fits = (demands <= astuple(limits)).all(axis=1)
        sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
        if fits.any():
            sequence_ids[fits], offsets[fits] = bin_pack(demands[fits], limits)
        sequence_tokens = np.bincount(sequence_ids, lengths * fits).astype(np.int64)[
            sequence_ids
        ]
        placements = (
            sequence_ids * n_pools + pool["pool"][0].as_py(),
            offsets,
            sequence_tokens,
        )
        return [
            *pool["example"].flatten(),
            *(pa.array(column, mask=~fits) for column in placements),
        ]

    def pack_pools(batches: Batches) -> Iterator[Sequence]:
        for batch in align_batches_to_groups(batches, ["pool"]):
            starts = find_run_starts(batch["pool"].to_numpy()).tolist()
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield pack_pool(batch.slice(start, stop - start))

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    pools = (
        hashed_examples.withColumn("pool", pmod("ticket", n_pools).cast("int"))
        .repartitionById(min(n_pools, max(parallelism, n_pools // 16)), "pool")
        .sortWithinPartitions("pool", "ticket")
    )
    return map_batches(
        pools, pack_pools, StructType([*passthrough_schema, *placement_schema])
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks that each fit a sequence.

    The text column is replaced by ``start`` (token offset in the document), ``length``,
    ``loss_tokens`` (all but the chunk's first token, which is never predicted), ``doc_tokens`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text yields one chunk containing only
    ``end_id``. Duplicate rows are chunked separately.
    """
    tokenizer_definition = bpe.read_tokenizer(tokenizer_path)
    chunk_schema = StructType.fromDDL(CHUNK_SCHEMA)
    passthrough_schema = docs.drop(text_col, *chunk_schema.names).schema
    max_length = min(limits.tokens, limits.loss_tokens + 1)

    def chunk_batches(batches: Batches) -> Iterator[Sequence]:
        encoder = bpe.encoder_for(tokenizer_definition)
        for batch in slice_batches(batches, 0, WORD_SLICE_BYTES):
            encoded = encoder.encode(batch.column(0))
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4"
            )
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // max_length)
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            starts = max_length * expand_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(doc_lengths[rows] - starts, max_length)
            chunk_token_ids = from_byte_buffer(ids, 4 * lengths_to_offsets(lengths))
            passthrough_columns = (column.take(rows) for column in batch.columns[1:])
            yield [
                *passthrough_columns,
                starts,
                lengths,
                lengths - 1,
                doc_lengths[rows],
                chunk_token_ids,
            ]

    selected = docs.select(
        to_utf8_bytes(text_col), *map(quoted, passthrough_schema.names)
    )
    renamed = selected.toDF(*(f"c{i}" for i in range(len(selected.columns))))
    return map_batches(
        renamed, chunk_batches, StructType([*passthrough_schema, *chunk_schema])
    )


def _count_turn_tokens(
    turns: DataFrame, tokenizer_path: str, loss_roles: Sequence[str]
) -> DataFrame:
    length = (size("ids") + 1).cast("long")
    loss_tokens = when(col("role").isin(*loss_roles), length).otherwise(0)
    encoded = bpe.encode(turns, tokenizer_path)
    return encoded.withColumns({"length": length, "loss_tokens": loss_tokens}).drop(
        "role", "ids"
    )


def build_conversation_examples(
    turns: DataFrame, tokenizer_path: str, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Aggregate turns into one example per ``conv_id``, with its ``length`` and ``loss_tokens``.

    Each turn contributes the tokens of its ``text`` plus an end-of-turn token. Only turns whose
    ``role`` is in ``loss_roles`` count toward the loss; a null role never does. Duplicate turns
    are counted each time, and turns with a null id are grouped into one conversation.
    """
    token_counts = _count_turn_tokens(
        turns.select("conv_id", "role", "text"), tokenizer_path, loss_roles
    )
    return token_counts.groupBy("conv_id").agg(
        F.sum("length").alias("length"), F.sum("loss_tokens").alias("loss_tokens")
    )


def _chunk_turns(
    turns: Iterable[Sequence[int]], limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, tokens, loss tokens) chunks from (tokens, loss tokens: all or none) turns."""
    start = length = loss_tokens = 0
    for n_remaining, has_loss in turns:
        max_length = (
            min(limits.tokens, limits.loss_tokens) if has_loss else limits.tokens
        )
        keep_whole = n_remaining <= max_length
        while n_remaining:
            available = min(
                limits.tokens - length,
                limits.loss_tokens - loss_tokens if has_loss else n_remaining,
            )
            n_consumed = (
                0
                if keep_whole and n_remaining > available
                else min(n_remaining, available)
            )
            length += n_consumed
            loss_tokens += n_consumed if has_loss else 0
            n_remaining -= n_consumed
            if n_remaining:
                yield start, length, loss_tokens
                start, length, loss_tokens = start + length, 0, 0
    yield start, length, loss_tokens


def chunk_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Like `build_conversation_examples`, but split conversations that do not fit one sequence.

    A chunk's ``start`` is its token offset in the conversation, ordered by ``turn``. Each chunk
    holds as many whole turns as fit, and a turn is split only if it exceeds a limit on its own.
    Null turn numbers sort first; ties are broken by length and then by loss tokens.
    """
    token_counts = _count_turn_tokens(
        turns.select("conv_id", "turn", "role", "text"), tokenizer_path, loss_roles
    )
    sorted_turns = (
        token_counts.repartition("conv_id")
        .sortWithinPartitions(*token_counts.columns)
        .drop("turn")
    )

    def chunk_batches(batches: Batches) -> Iterator[Sequence]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        chunks = (
            (conv_id, *chunk)
            for conv_id, conv_rows in groupby(rows, key=lambda row: row[0])
            for chunk in _chunk_turns((row[1:] for row in conv_rows), limits)
        )
        while output_rows := list(islice(chunks, CHUNKS_PER_BATCH)):
            yield [list(column) for column in zip(*output_rows)]

    chunk_schema = StructType.fromDDL("start long, length long, loss_tokens long")
    return map_batches(
        sorted_turns,
        chunk_batches,
        StructType([token_counts.schema["conv_id"], *chunk_schema]),
    )


def assemble_sequences(
    packed_chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed `chunk_documents` output into one row per sequence.

    Each row has the sequence's ``ids`` and ``segment_offsets``. The ids are padded to the token
    limit unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id", "sequence_tokens").agg(
        sorted_chunks.alias("pieces")
    )
    n_tokens = col("sequence_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(limits.tokens).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        "sequence_tokens",
        col("pieces.offset").alias("segment_offsets"),
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
