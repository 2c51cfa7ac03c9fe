"""URL allowlist and blocklist filtering with bit-parallel wildcard matching.

All rules are matched at once using the Shift-And algorithm (Baeza-Yates and Gonnet, 1992). Each
rule uses one bit per character in a state vector of 64-bit words. Each URL byte shifts and masks
the whole vector, and a wildcard is a state with a self-loop. Matching is linear in the URL length
regardless of wildcards and requires no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from riskframe.functions.literals import quoted
from riskframe.llm.batches import append_columns, to_byte_buffer

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
SLASH, STAR = b"/*"
WORD_BITS = 64
MAX_STATE_WORDS_PER_BLOCK = 1 << 18

_UNRESERVED = (ascii_letters + digits + "-._~").encode()
_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_PORT = re.compile(rb":\d*$")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and path ``pattern``, such as ``example.org/drafts/``.

    The pattern matches the host and all its subdomains, and matches the path by prefix. ``*``
    matches any sequence of characters within the host or within the path. A trailing ``$`` anchors
    the match to the end of the path.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or "/" not in self.pattern:
            raise ValueError(
                f"{self} needs the verdict allow or block, and a host and path."
            )


class WildcardAutomaton:
    """Finds the first pattern that matches a URL in canonical form (``.`` + host + path)."""

    def __init__(self, patterns: Sequence[str]):
        n_bits = sum(len(pattern.encode()) + 2 for pattern in patterns)
        n_words = n_bits // WORD_BITS + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        self._pattern_at = np.full(n_words * WORD_BITS + 1, -1)
        is_host_byte = np.arange(256) != SLASH
        state = 0
        for pattern_index, pattern in enumerate(patterns):
            host, _, path = pattern.encode().partition(b"/")
            path = path[:-1] if path.endswith(b"$") else path + b"*"
            _set_bit(self._initial, ..., state)
            for glob, wildcard_bytes in (
                (b"*." + host.lower(), is_host_byte),
                (b"/" + path, ...),
            ):
                for byte in glob:
                    if byte == STAR:
                        _set_bit(self._stay, wildcard_bytes, state)
                    else:
                        state += 1
                        _set_bit(self._enter, byte, state)
            _set_bit(self._final, ..., state)
            self._pattern_at[state] = pattern_index
            # No transition enters an initial state, so bits cannot carry into the next pattern.
            state += 1

    def first_fit(self, urls: pa.BinaryArray) -> np.ndarray:
        """Return the index of the first matching pattern for each URL, or -1 if none matches."""
        block_size = max(1, MAX_STATE_WORDS_PER_BLOCK // len(self._initial))
        blocks = (
            urls.slice(start, block_size) for start in range(0, len(urls), block_size)
        )
        return np.concatenate([self._first_final(self._run(block)) for block in blocks])

    def _run(self, urls: pa.BinaryArray) -> np.ndarray:
        """Return each URL's final state vector. Vectorized across URLs, sorted longest first."""
        data, offsets = to_byte_buffer(urls)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts = offsets[order]
        states = np.tile(self._initial, (len(urls), 1))
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        for position, n_active in enumerate(active_counts):
            byte = data[starts[:n_active] + position]
            prev_states = states[:n_active]
            shifted = prev_states << 1
            shifted[:, 1:] |= prev_states[:, :-1] >> (WORD_BITS - 1)
            states[:n_active] = (shifted & self._enter[byte]) | (
                prev_states & self._stay[byte]
            )
        return states[np.argsort(order)]

    def _first_final(self, states: np.ndarray) -> np.ndarray:
        accepting = states & self._final
        word_index = (accepting != 0).argmax(axis=1)
        word = accepting[np.arange(len(accepting)), word_index]
        lowest_bit = np.bitwise_count(~word & (word - 1))
        return np.where(
            word != 0, self._pattern_at[word_index * WORD_BITS + lowest_bit], -1
        )


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding any query or fragment.

    ASCII letters in the host are lowercased.
    """
    host, path = (
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def _unescape(escape: re.Match) -> bytes:
    byte = int(escape[1], 16)
    return bytes([byte]) if byte in _UNRESERVED or byte >= 0x80 else escape[0].upper()


def normal_form(url: bytes) -> bytes:
    """Normalize a canonical URL so that equivalent URLs compare equal (based on RFC 3986, 6.2.2).

    Strips the userinfo, port and trailing dots from the host. Ensures the path starts with a slash,
    resolves dot segments and collapses repeated slashes. Percent-encoded unreserved and non-ASCII
    characters are decoded.
    """
    authority, _, path = url[1:].partition(b"/")
    host = _PORT.sub(b"", authority.rpartition(b"@")[2])
    host = _ESCAPE.sub(_unescape, host).lower().rstrip(b".")
    resolved_segments: list[bytes] = []
    segments = _ESCAPE.sub(_unescape, path).split(b"/")
    for segment in segments:
        if segment == b"..":
            del resolved_segments[-1:]
        elif segment not in (b"", b"."):
            resolved_segments.append(segment)
    if segments[-1] in (b"", b".", b".."):
        resolved_segments.append(b"")
    return b"/".join([b"." + host, *resolved_segments]) if host else url


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallback_rules: Sequence[Rule] = (),
    default: str = ALLOW,
    url_col: str = "url",
    normalize: bool = True,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` or ``fallback_rule``, and ``verdict``.

    The longest matching pattern takes precedence. Ties prefer block rules, then alphabetical order.
    ``fallback_rules`` apply only if none of the ``rules`` match, and ``default`` applies if nothing
    matches. A URL that is null or lacks ``://`` has an empty host and path and matches no rule.
    Rows are processed independently, so duplicates are preserved and empty input returns an empty
    DataFrame.

    With ``normalize``, rules are matched against each URL's `normal_form`, so they cannot be
    bypassed with a port, percent-encoding or ``..``. The ``host`` and ``path`` output columns are
    not affected by this option.
    """

    def precedence_key(rule: Rule) -> tuple:
        return -len(rule.pattern), rule.verdict != BLOCK, rule.pattern

    sorted_rules = [
        *sorted(rules, key=precedence_key),
        *sorted(fallback_rules, key=precedence_key),
    ]
    patterns = [rule.pattern for rule in sorted_rules]
    n_rules = len(rules)
    lookup_columns = [
        [None, *patterns[:n_rules], *[None] * len(fallback_rules)],
        [None, *[None] * n_rules, *patterns[n_rules:]],
        [default, *(rule.verdict for rule in sorted_rules)],
    ]
    lookup_columns = [pa.array(column, pa.string()) for column in lookup_columns]
    automaton = WildcardAutomaton(patterns)

    def classify_batch(urls: pa.Array) -> Sequence:
        if normalize:
            urls = pa.array(map(normal_form, urls.to_pylist()), pa.binary())
        match_indices = automaton.first_fit(urls) + 1
        return [column.take(match_indices) for column in lookup_columns]

    host, path = parse_host_and_path(col(quoted(url_col)))
    canonical_url = concat(lit("."), "host", "path").cast("binary")
    schema = "rule string, fallback_rule string, verdict string"
    return append_columns(
        pages.withColumns({"host": host, "path": path}),
        [canonical_url],
        classify_batch,
        schema,
    )
