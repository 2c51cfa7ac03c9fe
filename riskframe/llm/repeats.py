"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A single suffix array over the corpus would have to be built on one machine. Instead, the windows
(all substrings of the minimum length) are partitioned across many small suffix arrays so that
identical windows are co-located:

1. Each window selects an *anchor* (a minimizer), a substring of just over half its length, based
   only on its content. Adjacent windows usually share an anchor and are grouped into a *segment*.
2. Segments with a unique anchor cannot contain a repeat and are filtered out. This eliminates
   most of the corpus while shuffling only 128-bit fingerprints.
3. Identical segments are counted and deduplicated to one representative.
4. The distinct segments of each anchor are joined to their text and indexed in a suffix array,
   where identical windows are adjacent.

To handle skew, an anchor with too many distinct segments for one array is split into bands of a
few windows. Bands that still differ are split into single windows, which steps 2 and 3 resolve.
Even a passage shared by a third of all documents is therefore never collected in one task, and no
repeats are missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    first,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from riskframe.llm.batches import (
    Batches,
    append_columns,
    split_by_weight,
    to_byte_buffer,
    expand_ranges,
    map_batches,
    run_lengths,
    find_run_starts,
    slice_batches,
    to_utf8_bytes,
    align_batches_to_groups,
)
from riskframe.llm.keyed import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SaltedGroups,
    join_results,
    row_key,
    unique_column_name,
)
from riskframe.llm.suffix_sort import build_suffix_arrays
from riskframe.operators.columns import union_all
from riskframe.sources.workspace import materialize

MIN_LENGTH = 200
SEGMENTS_PER_ARRAY = 32
WINDOWS_PER_BAND = 8
NGRAM_BYTES = 8
SCAN_BYTES = 1 << 16
SORT_BYTES = 2 << 20

SPAN_COLUMNS = [*ROW_KEY, "start", "length"]
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, length int"


def choose_anchors(data: np.ndarray, min_length: int) -> tuple[np.ndarray, int]:
    """Return the anchor start offset for each window, and the anchor length.

    The anchor starts or ends at the window's 8-gram with the smallest hash, whichever fits in the
    window. This is the mod-minimizer of Groot Koerkamp and Pibiri (2024).
    """
    n_offsets = (min_length - NGRAM_BYTES + 1) // 2
    ngrams = np.ndarray(len(data) - NGRAM_BYTES + 1, "<u8", data, strides=1)
    min_hashes = (ngrams * 0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < 2 * n_offsets:
        step = min(covered, 2 * n_offsets - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    n_windows = len(data) - min_length + 1
    anchors = min_hashes[:n_windows].astype(np.int32)
    anchors[anchors - np.arange(n_windows, dtype=np.int32) >= n_offsets] -= n_offsets
    return anchors, min_length - n_offsets + 1


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    parts = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(starts)).view(
        np.int64
    )


def _window_starts(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start offsets of all windows that do not cross a text boundary."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0))


def _extract_segments(batches: Batches, min_length: int) -> Iterator[Sequence]:
    """Yield each segment's span, relative anchor offset, anchor hash and content hash."""
    for batch in slice_batches(batches, "text", SCAN_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        windows = _window_starts(offsets, min_length)
        if not len(windows):
            continue
        anchors, anchor_length = choose_anchors(data, min_length)
        run_starts = find_run_starts(anchors[windows])
        starts = windows[run_starts]
        lengths = run_lengths(run_starts, len(windows)) + min_length - 1
        rows = offsets.searchsorted(starts, "right") - 1
        content = data.tobytes()
        yield [
            *(batch[name].to_numpy()[rows] for name in ROW_KEY),
            (starts - offsets[rows]).astype(np.int32),
            lengths.astype(np.int32),
            (anchors[starts] - starts).astype(np.int32),
            _hash_ranges(content, anchors[starts], anchors[starts] + anchor_length),
            _hash_ranges(content, starts, starts + lengths),
        ]


def find_repeated_windows(
    segments: pa.Array, group_starts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return offsets into the concatenated segments of windows that repeat within their group."""
    data, offsets = to_byte_buffer(segments)
    suffix_array = build_suffix_arrays(
        data, np.append(offsets[group_starts], len(data))
    )
    is_window = np.zeros(len(data), bool)
    is_window[_window_starts(offsets, min_length)] = True
    suffix_array = suffix_array[is_window[suffix_array]]
    left, right = suffix_array[:-1], suffix_array[1:]
    # Compare back to front, since adjacent sorted windows are most likely to differ at the end.
    ngrams = sliding_window_view(data, NGRAM_BYTES).view("<u8")[:, 0]
    for shift in (*range(min_length - NGRAM_BYTES, 0, -NGRAM_BYTES), 0):
        is_equal = ngrams[left + shift] == ngrams[right + shift]
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return np.flatnonzero(is_repeated)


def _search_segments(batches: Batches, min_length: int) -> Iterator[Sequence]:
    """Yield a span for each run of repeated windows. Segments must be sorted by anchor."""
    for batch in align_batches_to_groups(batches, ["anchor"]):
        bounds = np.append(find_run_starts(batch["anchor"].to_numpy()), len(batch))
        group_bytes = np.add.reduceat(batch["length"].to_numpy(), bounds[:-1])
        for low, high in split_by_weight(group_bytes, SORT_BYTES):
            chunk = batch.slice(bounds[low], bounds[high] - bounds[low])
            windows = find_repeated_windows(
                chunk["text"], bounds[low:high] - bounds[low], min_length
            )
            run_starts = find_run_starts(windows - np.arange(len(windows)))
            _, offsets = to_byte_buffer(chunk["text"])
            rows = offsets.searchsorted(windows[run_starts], "right") - 1
            yield [
                *(chunk[name].to_numpy()[rows] for name in ROW_KEY),
                chunk["start"].to_numpy()[rows] + windows[run_starts] - offsets[rows],
                run_lengths(run_starts, len(windows)) + min_length - 1,
            ]


def _filter_duplicated_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = SaltedGroups(segments, keys, spread_by=SPAN_COLUMNS)
    return groups.join(groups.summarize({"n": count("*")}).filter("n > 1").drop("n"))


def _get_candidate_segments(segments: DataFrame) -> DataFrame:
    """Return the distinct segments of anchors that have at least one non-duplicated segment."""
    distinct_segments = segments.groupBy("anchor", "content").agg(
        count("*").alias("n_copies"),
        *(first(name).alias(name) for name in (*SPAN_COLUMNS, "lead")),
    )
    groups = SaltedGroups(distinct_segments, ["anchor"], spread_by=["content"])
    anchor_stats = groups.summarize(
        {"n_segments": count("*"), "fewest": F.min("n_copies")}
    )
    return groups.join(anchor_stats.filter("fewest = 1")).select(
        *SPAN_COLUMNS, "lead", "anchor", "n_segments"
    )


def _join_segment_text(
    segments: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add each segment's ``text``. Documents with duplicate keys each produce an output row.

    The documents are joined unmodified so that Spark can reuse their shuffle across joins.
    """
    segments_col = unique_column_name(docs, "wanted")
    join_key = row_key(id_col, text_col)
    segments_by_doc = segments.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "length", "lead", "anchor")).alias(segments_col)
    )
    extract_expr = "own -> struct(own AS place, substring(text, own.start + 1, own.length) AS text)"
    return (
        join_results(docs, join_key, segments_by_doc, "inner")
        .select(
            *join_key,
            col(segments_col).alias("wanted"),
            to_utf8_bytes(text_col).alias("text"),
        )
        .selectExpr(*ROW_KEY, f"inline(transform(wanted, {extract_expr}))")
        .select(*ROW_KEY, "place.*", "text")
    )


def _split_segments(skewed_segments: DataFrame, min_length: int) -> DataFrame:
    """Split segments into subsegments such that any two are identical or share no window.

    A band groups the windows that start at a similar distance before the anchor. Their overlap is
    almost a full window and is used as the band's anchor.
    """
    width = WINDOWS_PER_BAND
    max_shift = f"(length - {min_length})"
    band_ids_expr = (
        f"sequence(int((lead - {max_shift}) div {width}), int(lead div {width}))"
    )
    bands = (
        skewed_segments.selectExpr("*", f"explode({band_ids_expr}) AS band")
        .selectExpr(
            "*",
            f"lead - band * {width} AS high",
            f"greatest(high - {width - 1}, 0) AS low",
            f"substring(text, low + 1, least(high, {max_shift}) - low + {min_length}) AS part",
        )
        .selectExpr(
            *ROW_KEY,
            "start + low AS start",
            "part AS text",
            f"xxhash64(band, substring(text, high + 1, {min_length - width + 1})) AS anchor",
        )
    )
    groups = SaltedGroups(bands, ["anchor"], [*ROW_KEY, "start"])
    text_hash = xxhash64("text")
    anchor_stats = groups.summarize(
        {"n": count("*"), "alike": F.min(text_hash) == F.max(text_hash)}
    )
    return (
        groups.join(anchor_stats.filter("n > 1"))
        .selectExpr("*", f"if(alike, length(text), {min_length}) AS length")
        .selectExpr("*", "explode(sequence(0, length(text) - length)) AS shift")
        .selectExpr(
            *ROW_KEY,
            "start + shift AS start",
            "length",
            "anchor",
            "xxhash64(substring(text, shift + 1, length)) AS content",
        )
    )


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    segments_per_array: int = SEGMENTS_PER_ARRAY,
) -> DataFrame:
    """Return byte spans (`SPAN_COLUMNS`) covering exactly the repeated windows. Spans may overlap."""
    if min_length <= NGRAM_BYTES:
        raise ValueError(f"min_length must be more than {NGRAM_BYTES} bytes.")
    texts = docs.select(
        *row_key(id_col, text_col), to_utf8_bytes(text_col).alias("text")
    )
    extract_fn = partial(_extract_segments, min_length=min_length)
    segments = map_batches(
        texts, extract_fn, f"{SPAN_SCHEMA}, lead int, anchor long, content long"
    )
    shared_anchor_segments = materialize(
        _filter_duplicated_segments(segments, ["anchor"])
    )
    duplicates = _filter_duplicated_segments(
        shared_anchor_segments, ["anchor", "content"]
    )

    candidates = materialize(_get_candidate_segments(shared_anchor_segments))
    is_skewed = col("n_segments") > segments_per_array
    unskewed_segments = _join_segment_text(
        candidates.filter(~is_skewed), docs, id_col, text_col
    )
    by_anchor = (
        unskewed_segments.repartition("anchor")
        .distinct()
        .sortWithinPartitions("anchor")
    )
    matches = map_batches(
        by_anchor, partial(_search_segments, min_length=min_length), SPAN_SCHEMA
    )

    subsegments = _split_segments(
        _join_segment_text(candidates.filter(is_skewed), docs, id_col, text_col),
        min_length,
    )
    # Repartition before counting, since the subsegments come from a few hot anchors.
    skewed_matches = _filter_duplicated_segments(
        subsegments.repartition(*SPAN_COLUMNS), ["anchor", "content"]
    )
    return union_all(
        spans.select(*SPAN_COLUMNS) for spans in (duplicates, matches, skewed_matches)
    )


def _merge_spans(packed_spans: list[int] | None) -> list[list[int]]:
    """Merge overlapping or adjacent spans, given sorted and packed as ``start * 2**32 + length``."""
    spans: list[list[int]] = []
    for packed in packed_spans or ():
        start, length = divmod(packed, 1 << 32)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], start + length)
        else:
            spans.append([start, start + length])
    return spans


def _remove_spans(
    text: bytes, spans: Sequence[Sequence[int]], whole_characters: bool
) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    parts = (text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
    if whole_characters and spans:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    segments_per_array: int = SEGMENTS_PER_ARRAY,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    The text column is replaced by ``n_bytes``, the removed ``spans`` (merged byte ranges from
    ``start`` inclusive to ``stop`` exclusive) and the remaining bytes in ``kept``. All occurrences
    are removed, including those that overlap or are in the same document. Matches never cross
    document boundaries. With ``whole_characters``, partial characters at span boundaries are also
    removed, so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate
    rows count as repeats of each other. IDs may be null or non-unique. Empty input returns an
    empty DataFrame.
    """
    repeated_spans = find_repeats(
        docs, min_length, id_col, text_col, segments_per_array
    )
    spans_col = unique_column_name(docs, "ranges")
    packed = shiftleft(col("start").cast("long"), 32) + col("length")
    spans_by_doc = repeated_spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(packed)).alias(spans_col)
    )

    def deduplicate_batch(texts: pa.Array, packed_spans: pa.Array) -> Sequence:
        texts = texts.to_pylist()
        spans = [_merge_spans(doc_spans) for doc_spans in packed_spans.to_pylist()]
        deduped = [
            _remove_spans(text, doc_spans, whole_characters)
            for text, doc_spans in zip(texts, spans)
        ]
        return [
            [len(text) for text in texts],
            [list(map(tuple, doc_spans)) for doc_spans in spans],
            deduped,
        ]

    return append_columns(
        join_results(docs, row_key(id_col, text_col), spans_by_doc),
        [to_utf8_bytes(text_col), col(spans_col)],
        deduplicate_batch,
        "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary",
        drop=[text_col, spans_col],
    )
