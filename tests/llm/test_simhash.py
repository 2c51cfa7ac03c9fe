"""Test SimHash fingerprints and clusters against brute-force reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from riskframe.llm import queries, simhash
from riskframe.llm.components import connected_components
from tests.helpers import create_df
from tests.llm import corpora


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_min_component_ids(
    ids: list, fingerprints: list[int], max_distance: int
) -> list:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.array([np.inf if node_id is None else node_id for node_id in ids])
    while (
        (new_labels := np.where(adjacency, labels, np.inf).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return [None if label == np.inf else int(label) for label in labels]


@pytest.mark.parametrize(
    ("distance", "crowded_size"), [(0, 256), (2, 256), (2, 3), (3, 20)]
)
def test_fingerprint_clusters_match_brute_force(spark, distance, crowded_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(900):
        values.append(
            rng.choice(values)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    df = create_df(
        spark, "id long, fingerprint long", *enumerate(reversed(signed_values))
    )
    clustered_df = simhash.cluster_fingerprints(df, distance, crowded_size).orderBy(
        "id"
    )
    expected = compute_min_component_ids(
        list(range(len(values))), values[::-1], distance
    )
    assert [row.component_id for row in clustered_df.collect()] == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = create_df(
        spark, "high long, low long", *((max(p), min(p)) for p in zip(nodes, nodes[1:]))
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(nodes, 0)


def test_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows(long_words=20_000)
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    actual = simhash.find_near_duplicate_clusters(docs).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(
        zip(ids, fingerprints, compute_min_component_ids(ids, fingerprints, 2))
    )
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 4, 5, 6, 7, 8, 9, 10, 10, None, None]
    )
    corpora.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert not simhash.find_near_duplicate_clusters(
        corpora.create_documents_df(spark, [])
    ).collect()


def test_sample_documents_match_brute_force(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, docs.text))
    component_ids = compute_min_component_ids(list(docs.doc_id), fingerprints, 2)
    expected = set(
        zip(
            docs.doc_id,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            component_ids,
        )
    )
    assert (
        set(map(tuple, queries.simhash_components(spark, small_dir).collect()))
        == expected
    )
