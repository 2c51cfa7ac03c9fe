"""Near-duplicate detection using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
from (position, byte) to fingerprints counts the matching bytes of every pair with at least one
match. Candidate pairs that reach the threshold are then verified by exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is partitioned into buckets,
each the intersection of a few posting lists. A pair that reaches the threshold matches in some j
of the first j + d positions and therefore shares a bucket. The value of j grows with the corpus to
keep buckets small. Skewed buckets are split further until 8 - d bytes are fixed, which limits them
to 256**d members. Exact duplicates share a fingerprint and are counted only once.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    posexplode,
    row_number,
    when,
)
from xxhash import xxh64_intdigest

from riskframe.functions.literals import typed_literal, quoted
from riskframe.llm.batches import (
    Batches,
    append_columns,
    split_by_weight,
    expand_ranges,
    map_batches,
    run_lengths,
    find_run_starts,
    to_utf8_bytes,
    align_batches_to_groups,
)
from riskframe.llm.components import connected_components, union_components
from riskframe.llm.keyed import (
    ROW_KEY,
    SaltedGroups,
    join_results,
    row_key,
    unique_column_name,
)
from riskframe.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

N_BYTES = 8
TARGET_BUCKET_SIZE = 16
SKEWED_BUCKET_SIZE = 256
MAX_COUNTS_PER_BLOCK = 1 << 20

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BIN_OFFSETS = 256 * np.arange(N_BYTES, dtype=np.uint16)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the shingle hashes as a signed int64, or 0 for no words."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), "<u8"
    )
    bins = hashes.view(np.uint8).reshape(-1, N_BYTES) + _BIN_OFFSETS
    bit_counts = (
        np.bincount(bins.ravel(), minlength=256 * N_BYTES).reshape(N_BYTES, 256)
        @ _BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _byte_mask(positions: Sequence[int]) -> int:
    return int.from_bytes(
        [255 * (p in positions) for p in range(N_BYTES)], "little", signed=True
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Assign each ``fingerprint`` to buckets keyed by a byte ``mask`` and the ``fixed`` bytes."""
    min_matches = N_BYTES - max_distance
    target_depth = math.ceil(
        math.log(fingerprints.count() / TARGET_BUCKET_SIZE + 2, 256)
    )
    depth = min(target_depth, min_matches)
    coarse_combos = list(combinations(range(depth + max_distance), depth))
    fine_combos = list(combinations(range(N_BYTES), min_matches))
    fine_masks = [
        [_byte_mask(fine) for fine in fine_combos if fine[:depth] == prefix]
        for prefix in coarse_combos
    ]

    fixed_bytes = col("fingerprint").bitwiseAND(col("mask")).alias("fixed")
    masks = posexplode(
        typed_literal([_byte_mask(prefix) for prefix in coarse_combos], "array<long>")
    )
    postings = fingerprints.select("fingerprint", masks.alias("kind", "mask")).select(
        "*", fixed_bytes
    )
    buckets = SaltedGroups(postings, ["kind", "fixed"], spread_by=["fingerprint"])
    candidates = buckets.join(
        buckets.summarize({"size": count("*")}).filter("size > 1")
    )
    split_masks = get(typed_literal(fine_masks, "array<array<long>>"), col("kind"))
    final_masks = when(col("size") > skew_threshold, split_masks).otherwise(
        array("mask")
    )
    return candidates.select("fingerprint", explode(final_masks).alias("mask")).select(
        "*", fixed_bytes
    )


def find_close_pairs(
    bucket_ids: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same bucket within ``max_distance``, in blocks of bounded size."""
    min_matches = N_BYTES - max_distance
    # A bucket's fixed bytes match for all its pairs, so count them up front. At least one required
    # match is left for the inverted index to find.
    is_fixed = masks.view(np.uint8).reshape(-1, N_BYTES) != 0
    is_precounted = is_fixed & (is_fixed.cumsum(axis=1) < min_matches)
    base_counts = is_precounted.sum(axis=1)
    rows, positions = np.nonzero(~is_precounted)
    values = fingerprints.view(np.uint8).reshape(-1, N_BYTES)[rows, positions]
    terms = (bucket_ids[rows] * N_BYTES + positions) * 256 + values
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    next_posting = np.argsort(order) + 1
    n_candidates = terms[order].searchsorted(terms, "right") - next_posting
    for row_range in split_by_weight(
        np.bincount(rows, n_candidates).astype(np.int64), MAX_COUNTS_PER_BLOCK
    ):
        block = slice(*rows.searchsorted(row_range))
        candidates = postings[expand_ranges(next_posting[block], n_candidates[block])]
        pairs, match_counts = np.unique(
            rows[block].repeat(n_candidates[block]) << 32 | candidates,
            return_counts=True,
        )
        left, right = np.divmod(
            pairs[match_counts + base_counts[pairs >> 32] >= min_matches], 1 << 32
        )
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        is_close = np.bitwise_count(diff_bits) <= max_distance
        yield left[is_close], right[is_close]


def _build_spanning_edges(batches: Batches, max_distance: int) -> Iterator[Sequence]:
    """Yield a spanning forest for each batch of sorted buckets, at most one edge per fingerprint."""
    for batch in align_batches_to_groups(batches, ["mask", "fixed"]):
        fingerprints, masks, fixed_bytes = (
            column.to_numpy() for column in batch.columns
        )
        starts = find_run_starts(masks, fixed_bytes)
        bucket_ids = np.repeat(starts, run_lengths(starts, len(batch)))
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(nodes))
        for left, right in find_close_pairs(
            bucket_ids, masks, fingerprints, max_distance
        ):
            union_components(labels, node_indices[left], node_indices[right])
        is_non_root = nodes[labels] != nodes
        yield [nodes[is_non_root], nodes[labels][is_non_root]]


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = SKEWED_BUCKET_SIZE,
) -> DataFrame:
    """Add each cluster's minimum ``id`` and ``fingerprint`` as ``component_id`` and ``root``."""
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(f"max_distance must be from 0 to {N_BYTES - 1}.")
    fingerprint_groups = SaltedGroups(df, ["fingerprint"], spread_by=["id"])
    fingerprints = materialize(fingerprint_groups.summarize({"first_id": F.min("id")}))
    buckets = _assign_buckets(fingerprints, max_distance, skew_threshold)
    by_bucket = buckets.repartition("mask", "fixed").sortWithinPartitions(
        "mask", "fixed"
    )
    build_edges = partial(_build_spanning_edges, max_distance=max_distance)
    roots = connected_components(
        map_batches(by_bucket, build_edges, "high long, low long")
    )

    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = with_roots.selectExpr(
        "fingerprint",
        "first_id",
        "salts AS copy_salts",
        "coalesce(root, fingerprint) AS root",
    )
    components = SaltedGroups(members, ["root"], spread_by=["fingerprint"])
    labelled = components.join(
        components.summarize({"component_id": F.min("first_id")})
    )
    return fingerprint_groups.join(
        labelled.selectExpr(
            "fingerprint", "copy_salts AS salts", "root", "component_id"
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> Sequence:
        return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    doc_id = col(quoted(id_col)).alias("id")
    text = to_utf8_bytes(text_col).alias("text")
    texts = docs.select(*row_key(id_col, text_col), doc_id, text)
    fingerprints = append_columns(
        texts, [col("text")], compute_fingerprints, "fingerprint long", drop=["text"]
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ID, ``fingerprint`` and ``component_id`` (its cluster's minimum ID).

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0, which is
    clustered like any other. Duplicate rows are preserved. Null IDs are ignored when choosing
    ``component_id``. Empty input returns an empty DataFrame.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    return clustered.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum ID per cluster (see `find_near_duplicate_clusters`)."""
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    min_id_groups = clustered.filter("id <=> component_id").groupBy("root")
    keys_to_keep = min_id_groups.agg(
        *(F.min(name).alias(name) for name in ROW_KEY)
    ).drop("root")
    join_key = row_key(id_col, text_col)
    row_num_col = unique_column_name(docs, "copy")
    row_num = row_number().over(Window.partitionBy(*join_key).orderBy(quoted(id_col)))
    matched_docs = join_results(docs, join_key, keys_to_keep, "left_semi")
    return (
        matched_docs.withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
