"""Per-language modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

Tokens are UTF-8 bytes, so the model needs no vocabulary, works for any script, and has at most
256 continuations per context. Every n-gram of each distinct text is counted, with no pruning.

An n-gram is encoded as an integer with its last byte least significant: ``gram >> 8`` is its
context, and its low bytes are its lower-order suffixes. The model is a table of shards, each a
sorted hash array with a parallel value array. N-grams are sharded by the last two bytes of their
context, and unigrams and bigrams are replicated to every shard, so a single shard can score a
position at any backoff depth. The most frequent n-grams are also stored in separate arrays that
are small enough to broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from riskframe.functions.literals import quoted
from riskframe.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    splitmix64,
    slice_batches,
    to_utf8_bytes,
)
from riskframe.llm.keyed import lookup_partition_count
from riskframe.sources.workspace import materialize

ORDER = 5
NGRAMS_PER_SHARD = 250_000
MAX_FREQUENT_NGRAMS = 2_000_000
NGRAM_SLICE_BYTES = 4 << 20
MAX_IN_MEMORY_COUNTS = 1_500_000
MAX_BROADCAST_DIGESTS = 1_000_000

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFF, 0xFE

# Fallback discounts for counts of 1, 2 and 3+ when a language has too few n-grams to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_SQL = "(shiftright(gram, 8) & 65535) * 40503 % 65537 % n_shards"
_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("value", "<f4")])


@dataclass(frozen=True)
class LanguageModel:
    """Sharded n-gram models, one per `subcorpus`.

    ``shards`` can be persisted like any other table. Its columns are ``subcorpus``, ``shard`` and
    two serialized `HashArrays`: all of the shard's ``entries`` and the ``frequent`` subset. A
    ``pooled`` model treats all languages as one.
    """

    shards: DataFrame
    order: int
    n_folds: int
    pooled: bool = False


@dataclass(frozen=True)
class HashArrays:
    """Lookup table of n-gram log-probabilities and context log backoff weights, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArrays":
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(unique_hashes, values[first_indices])

    @classmethod
    def unpack(cls, buffers: Iterable[bytes]) -> "HashArrays":
        entries = np.frombuffer(b"".join(buffers), _ENTRY_DTYPE)
        return cls.of(entries["hash"], entries["value"])

    def pack(self) -> bytes:
        return np.rec.fromarrays(
            [self.hashes, self.values], dtype=_ENTRY_DTYPE
        ).tobytes()

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes that are present, and their values (0 if missing)."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes))
        indices = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        found = self.hashes[indices] == hashes
        return found, np.where(found, self.values[indices], 0)

    def log_probabilities(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte given its context."""
        log_probs = np.zeros(len(ngrams))
        pending_rows = np.arange(len(ngrams))
        for length in range(order, 0, -1):
            found, values = self.look_up(hash_ngrams(ngrams[pending_rows], length))
            log_probs[pending_rows] += values
            pending_rows = pending_rows[~found]
            log_probs[pending_rows] += self.look_up(
                _hash_contexts(ngrams[pending_rows], length)
            )[1]
        log_probs[pending_rows] -= math.log(256)
        return log_probs


def hash_ngrams(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Hash the last ``length`` bytes of each n-gram. Distinct n-grams and contexts never collide."""
    return splitmix64(ngrams & (256**length - 1) | length << 56)


def _hash_contexts(ngrams: np.ndarray, length: int) -> np.ndarray:
    return splitmix64((ngrams & (256**length - 1)) >> 8 | (length + 8) << 56)


def language_or_default(lang_col: str) -> Column:
    """Return the language, mapping nulls to an empty string so they form their own group."""
    return coalesce(col(quoted(lang_col)).cast("string"), lit(""))


def subcorpus(
    text_col: str, lang_col: str | None, n_folds: int, shift: int = 0
) -> Column:
    """Build the subcorpus key: the document's fold digit, offset by ``shift``, then its language.

    Folds are assigned by text hash, so duplicates land in the same fold. Without a ``lang_col``,
    the key is just the fold digit.
    """
    fold = (pmod(xxhash64(to_utf8_bytes(text_col)), n_folds) + shift) % n_folds
    lang = lit("") if lang_col is None else language_or_default(lang_col)
    return concat(fold.cast("string"), lang).alias("subcorpus")


def compute_shard_ids(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash the last two context bytes of each n-gram to a shard id. Must match `_SHARD_SQL`."""
    return (ngrams >> 8 & 65535) * 40503 % 65537 % n_shards


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and each `END` marker, and the per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    buffer = np.concatenate([np.zeros(7, np.uint8), np.insert(data, offsets[1:], END)])
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">u8", buffer, strides=1) & (256**order - 1)
    padding = int.from_bytes([BEGIN] * order)
    for n_bytes in range(1, order):
        indices = (offsets[:-1] + n_bytes - 1)[np.diff(offsets) >= n_bytes]
        ngrams[indices] = (
            ngrams[indices] & (256**n_bytes - 1) | padding >> 8 * n_bytes << 8 * n_bytes
        )
    return ngrams, offsets


def slice_by_subcorpus(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches with ``subcorpus`` and ``text`` columns into single-subcorpus slices."""
    for batch in slice_batches(batches, "text", NGRAM_SLICE_BYTES):
        for name in batch["subcorpus"].unique():
            yield name.as_py(), batch.filter(pc.equal(batch["subcorpus"], name))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop duplicate rows. When there are few duplicates, only their texts are shuffled."""
    hashed = texts.withColumn("digest", xxhash64(*texts.columns))
    duplicate_digests = materialize(
        hashed.groupBy("digest").count().filter("count > 1").drop("count")
    )
    if duplicate_digests.count() > MAX_BROADCAST_DIGESTS:
        return texts.distinct()
    unique_rows, duplicate_rows = (
        hashed.join(broadcast(duplicate_digests), "digest", how).drop("digest")
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def _count_ngrams(batches: Batches, order: int) -> Iterator[Sequence]:
    """Count a task's n-grams with map-side aggregation, flushing when the buffer grows too large."""
    buffered_counts: dict[str, list[pa.Table]] = defaultdict(list)

    def count_buffered_rows() -> int:
        return sum(
            len(table) for tables in buffered_counts.values() for table in tables
        )

    def combine() -> None:
        for tables in buffered_counts.values():
            groups = pa.concat_tables(tables).group_by("values", use_threads=False)
            tables[:] = [
                groups.aggregate([("counts", "sum")]).rename_columns(
                    {"counts_sum": "counts"}
                )
            ]

    def flush() -> Iterator[Sequence]:
        while buffered_counts:
            name, (table,) = buffered_counts.popitem()
            for batch in table.to_batches():
                yield [pa.repeat(name, len(batch)), batch["values"], batch["counts"]]

    for name, text_batch in slice_by_subcorpus(batches):
        ngrams, _ = extract_byte_ngrams(text_batch["text"], order)
        buffered_counts[name].append(
            pa.Table.from_struct_array(pc.value_counts(ngrams.view(np.int64)))
        )
        if count_buffered_rows() > MAX_IN_MEMORY_COUNTS:
            combine()
            if count_buffered_rows() > MAX_IN_MEMORY_COUNTS // 2:
                yield from flush()
    combine()
    yield from flush()


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (number of distinct preceding bytes)."""
    suffix_sql = "gram & (shiftleft(1L, 8 * {}) - 1) AS gram"
    left_extensions = (
        counts.selectExpr(
            "subcorpus", "gram", f"explode(sequence(1, {order - 1})) AS length"
        )
        .selectExpr("subcorpus", "length", suffix_sql.format("(length + 1)"))
        .distinct()
    )
    suffixes = left_extensions.selectExpr(
        "subcorpus", "length", suffix_sql.format("length")
    )
    continuation_counts = suffixes.groupBy("subcorpus", "length", "gram").agg(
        count("*").alias("n")
    )
    return materialize(continuation_counts).unionByName(
        counts.withColumn("length", lit(order))
    )


def _estimate_discounts(length: int) -> Column:
    """Build an aggregate that estimates the discounts for counts 1, 2 and 3+ from counts of counts."""
    count_freqs = {
        n: count_if(expr(f"length = {length} AND n = {n}")) for n in (1, 2, 3, 4)
    }
    base = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = {
        n: n - (n + 1) * base * try_divide(count_freqs[n + 1], count_freqs[n])
        for n in (1, 2, 3)
    }
    discounts = (
        when((estimate > 0) & (estimate < n), estimate).otherwise(default)
        for (n, estimate), default in zip(estimates.items(), DEFAULT_DISCOUNTS)
    )
    return array(*discounts)


def _build_shard(key: tuple, counts: pa.Table, settings: pa.Table) -> pa.Table:
    """Compute a shard's interpolated probabilities, lowest order first, and sort them by hash."""
    (config,) = settings.to_pylist()
    hashes, values, prob_table = [], [], None
    for length, discounts in enumerate(config["discounts"], start=1):
        order_counts = counts.filter(pc.equal(counts["length"], length)).sort_by("gram")
        ngrams, n = (
            order_counts["gram"].to_numpy().view(np.uint64),
            order_counts["n"].to_numpy(),
        )
        discount = np.array(discounts)[np.minimum(n, 3) - 1]
        _, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        total, backoff_mass = (
            np.bincount(context_ids, weights)[context_ids] for weights in (n, discount)
        )
        lower_probs = (
            prob_table.look_up(hash_ngrams(ngrams, length - 1))[1]
            if prob_table
            else 1 / 256
        )
        prob_table = HashArrays.of(
            hash_ngrams(ngrams, length),
            (n - discount + backoff_mass * lower_probs) / total,
        )
        hashes += [prob_table.hashes, _hash_contexts(ngrams, length)]
        values += [prob_table.values, backoff_mass / total]
    entries = HashArrays.of(np.concatenate(hashes), np.log(np.concatenate(values)))
    frequent_hashes = hash_ngrams(ngrams[n >= config["least_frequent"]], length)
    frequent_entries = HashArrays.of(
        frequent_hashes, entries.look_up(frequent_hashes)[1]
    )
    row = key[0].as_py(), key[1].as_py(), entries.pack(), frequent_entries.pack()
    return pa.table(
        [[value] for value in row], names=["subcorpus", "shard", "entries", "frequent"]
    )


def _find_frequency_threshold(counts: DataFrame, most: int) -> int:
    """Return the smallest power-of-two count threshold that keeps no more than ``most`` n-grams."""
    log2_histogram = dict(counts.groupBy(F.length(F.bin("n")) - 1).count().collect())
    tail_counts = (
        sum(n for power, n in log2_histogram.items() if power >= min_power)
        for min_power in range(63)
    )
    return next(2**min_power for min_power, n in enumerate(tail_counts) if n <= most)


def train(
    docs: DataFrame,
    order: int = ORDER,
    text_col: str = "text",
    lang_col: str | None = "lang",
    n_folds: int = 1,
    grams_per_shard: int = NGRAMS_PER_SHARD,
    max_frequent: int = MAX_FREQUENT_NGRAMS,
) -> LanguageModel:
    """Train one model per language on the deduplicated texts of ``docs``.

    To score the training documents themselves, use two folds. Each fold gets its own models and is
    scored by the other fold's, so no text is predicted from its own n-grams. Without a
    ``lang_col``, all languages are pooled.

    Null texts are treated as empty. An empty input produces a model with no languages.
    """
    if not (2 <= order <= 7 and 1 <= n_folds <= 10):
        raise ValueError("The order must be from 2 to 7, and the folds from 1 to 10.")
    texts = _deduplicate_texts(
        docs.select(
            subcorpus(text_col, lang_col, n_folds),
            to_utf8_bytes(text_col).alias("text"),
        )
    )
    partial_counts = map_batches(
        texts,
        partial(_count_ngrams, order=order),
        "subcorpus string, gram long, n long",
    )
    highest_order_counts = partial_counts.groupBy("subcorpus", "gram").agg(
        F.sum("n").alias("n")
    )
    counts = _with_continuation_counts(materialize(highest_order_counts), order)
    settings = materialize(
        counts.groupBy("subcorpus").agg(
            array(
                *(_estimate_discounts(length) for length in range(1, order + 1))
            ).alias("discounts"),
            least(ceil(count("*") / grams_per_shard), lit(0xFFFF)).alias("n_shards"),
            lit(
                _find_frequency_threshold(
                    counts.filter(f"length = {order}"), max_frequent
                )
            ).alias("least_frequent"),
        )
    )
    all_shards_sql = "sequence(0L, n_shards - 1)"
    target_shards_sql = (
        f"explode(if(length <= 2, {all_shards_sql}, array({_SHARD_SQL}))) AS shard"
    )
    with_n_shards = counts.withColumn(
        "n_shards", lookup_partition_count(settings, col("subcorpus"), "n_shards")
    )
    sharded_counts = with_n_shards.selectExpr(
        "subcorpus", target_shards_sql, "length", "gram", "n"
    )
    replicated_settings = settings.selectExpr(
        "*", f"explode({all_shards_sql}) AS shard"
    )
    cogrouped = sharded_counts.groupBy("subcorpus", "shard").cogroup(
        replicated_settings.groupBy("subcorpus", "shard")
    )
    schema = "subcorpus string, shard long, entries binary, frequent binary"
    shards = materialize(cogrouped.applyInArrow(_build_shard, schema))
    return LanguageModel(shards, order, n_folds, pooled=lang_col is None)
