"""Test that collision-counting nearest neighbour search has at least 90% recall against brute force."""

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries
from riskframe.llm.neighbours import find_nearest_neighbours
from tests.helpers import create_df, to_pandas, collect_sorted_tuples
from tests.llm import corpora

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    recalls = []
    for query_id, group in neighbours.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbour_ids = group.iloc[:, 2].to_numpy()
        assert group["rank"].tolist() == list(range(1, k + 1))
        assert group["score"].is_monotonic_decreasing
        np.testing.assert_allclose(group["score"], scores[neighbour_ids], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:k], neighbour_ids).mean())
    return float(np.mean(recalls))


@pytest.mark.parametrize("shape", ["clusters", "mixed lengths", "wide"])
def test_recall_across_multiple_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3_000, 300 if shape == "wide" else 24))
    if shape == "clusters":
        vectors = 0.2 * vectors + vectors[rng.integers(0, 9, 3_000)]
    if shape == "mixed lengths":
        vectors *= rng.lognormal(size=(3_000, 1))
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 50 = 0")
    neighbours = to_pandas(
        find_nearest_neighbours(
            vectors_df, queries_df, 10, vectors_per_block=1_500, queries_per_block=25
        )
    )
    assert len(neighbours) == 600 and compute_recall(neighbours, vectors, 10) >= 0.9


def test_handles_invalid_vectors_ties_and_empty_input(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    )
    valid_vectors = [1.0, 0.0], [2.0, 1.0], [2.0, 1.0], [-1.0, 0.0], [1.0, 1.0, 1.0]
    rows = [*enumerate([*valid_vectors, *invalid_vectors]), (None, [1.0, 0.0])]
    vectors_df = corpora.with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, *rows)
    )
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_tuples(neighbours) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert not find_nearest_neighbours(vectors_df.limit(0), vectors_df).count()
    assert not find_nearest_neighbours(vectors_df, vectors_df.limit(0)).count()


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, *((vec_id, [0.3, 0.1, 0.7]) for vec_id in range(500))
    )
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), 3, vectors_per_block=100
    )
    assert [row[2] for row in collect_sorted_tuples(neighbours)] == [0, 2, 3]


def test_recall_on_sample_embeddings(spark, large_dir):
    embeddings = pd.read_parquet(f"{large_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    neighbours = to_pandas(queries.embedding_neighbours(spark, large_dir))
    assert set(neighbours["query_id"]) == set(
        embeddings.vec_id[embeddings.vec_id % 20 == 0]
    )
    assert (
        compute_recall(neighbours, np.stack(embeddings.embedding).astype(float), 20)
        >= 0.9
    )
