"""Test suffix arrays and repeated-substring removal against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.batches import to_byte_buffer, align_batches_to_groups
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.suffix_sort import build_suffix_arrays
from tests.llm import corpora


def remove_repeats_brute_force(texts: list[str | None], length: int) -> list[tuple]:
    """Return the byte length, number of removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (len(data), n_spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes())
        )
    return results


def assert_equals_brute_force(actual, rows: list[tuple], length: int) -> None:
    expected = zip(rows, remove_repeats_brute_force([row[1] for row in rows], length))
    assert Counter(
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in actual
    ) == Counter((row[0], *result) for row, result in expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab\0ÿ", max_size=40) | st.text("ab", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = to_byte_buffer(pa.array(texts))
    expected = [
        position
        for start, stop in zip(offsets, offsets[1:])
        for _, position in sorted(
            (data[i:stop].tobytes(), i) for i in range(start, stop)
        )
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_groups_are_not_split_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert aligned_keys == [[1], [2, 2, 2, 2], [3, 4]]


@pytest.mark.parametrize(("length", "segments_per_array"), [(9, 32), (16, 32), (21, 2)])
def test_dense_random_repeats(spark, length, segments_per_array):
    rng = random.Random(length)
    alphabet = "abc" if length == 9 else "ab"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(200))), "xx")
        for n in range(150)
    ]
    result_df = remove_repeats(
        corpora.create_documents_df(spark, rows),
        length,
        segments_per_array=segments_per_array,
    )
    assert_equals_brute_force(result_df.collect(), rows, length)


def test_edge_case_rows_boundaries_and_frequent_passage(spark):
    common, exact, short, split = (
        corpora.generate_text(n, 99, "abcdefgh") for n in range(100, 104)
    )
    texts = [
        *(
            f"{corpora.generate_text(n, 30)} {common[n % 50 :]} {corpora.generate_text(-n, 9)}"
            for n in range(200, 400)
        ),
        *(f"{delimiter}{exact[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{short[:199]}{delimiter}" for delimiter in "34"),
        split[:300],
        split[:150],
        split[150:300],
        "y" * 200,
        "x" * 201,
    ]
    rows = [
        *corpora.make_edge_case_rows(),
        *((100 + n, text, "xx") for n, text in enumerate(texts)),
    ]
    actual = remove_repeats(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    ).collect()
    assert_equals_brute_force(actual, rows, 200)
    corpora.assert_conflicting_columns_preserved(actual)


def test_removing_whole_characters_leaves_valid_utf8(spark):
    docs = corpora.create_documents_from_texts(
        spark, ["1abcdefghijé2", "3abcdefghijè4"]
    )
    assert {bytes(row.kept) for row in remove_repeats(docs, 10, True).collect()} == {
        b"12",
        b"34",
    }


def test_empty_input(spark):
    assert not remove_repeats(corpora.create_documents_df(spark, [])).collect()


def test_sample_documents_match_brute_force(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    expected = {
        (doc_id, size, size - len(remaining), n_spans, sha256(remaining).hexdigest())
        for doc_id, (size, n_spans, remaining) in zip(
            docs.doc_id, remove_repeats_brute_force(list(docs.text), 200)
        )
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, small_dir).collect()))
        == expected
    )
