"""Vectorized word tokenization, with memoization of per-word computations."""

from collections.abc import Callable
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from riskframe.llm.batches import to_byte_buffer, from_byte_buffer

WHITESPACE_BYTES = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Use larger slices than usual because each lookup scans all cached words.
WORD_SLICE_BYTES = 6 << 20
MEMO_BYTES = 32 << 20

_SPACE, _LETTER, _MARK, _OTHER = 0, 1, 2, 4

# UTF-8 lead bytes of letters and digits. C2, E2 and F0 start punctuation, symbols and emoji.
_ALNUM_LEAD_BYTES = {
    *(ascii_letters + digits).encode(),
    *range(0xC3, 0xE2),
    *range(0xE3, 0xF0),
}
_ALNUM_TRANSLATION_TABLE = bytes(
    ord("a" if byte in _ALNUM_LEAD_BYTES else " ") for byte in range(256)
)


def count_alphanumeric_runs(text: bytes) -> int:
    """Count maximal runs of letters and digits, i.e. words excluding standalone symbols."""
    return (b" " + text.translate(_ALNUM_TRANSLATION_TABLE, CONTINUATION_BYTES)).count(
        b" a"
    )


def split_words(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize non-null texts into a flat array of words and each text's offset into that array.

    Words are split on ASCII whitespace and between an ASCII letter and a ``punctuation`` byte.
    """
    class_by_byte = np.full(256, _OTHER, np.uint8)
    for chars, char_class in (
        (WHITESPACE_BYTES, _SPACE),
        (ascii_letters.encode(), _LETTER),
        (punctuation, _MARK),
    ):
        class_by_byte[list(chars)] = char_class
    data, offsets = to_byte_buffer(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(class_by_byte.tobytes()), np.uint8
    )
    in_word = char_classes != _SPACE
    is_word_start = np.empty(len(data) + 1, bool)
    is_word_start[1:-1] = ~in_word[:-1] | (
        char_classes[1:] | char_classes[:-1] == _LETTER | _MARK
    )
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & in_word
    word_bytes = data[in_word]
    words = from_byte_buffer(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.flatnonzero(is_word_start).searchsorted(offsets)


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    non_empty = offsets[:-1] < offsets[1:]
    sum_dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(non_empty), *values.shape[1:]), sum_dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sum_dtype)
    return sums


class WordCache:
    """Applies a function to arrays of words and caches the results in Arrow arrays.

    When full, the cache evicts its newer half, since frequent words tend to be seen first.
    """

    def __init__(self, function: Callable[[bytes], object], result_type: pa.DataType):
        self._function = function
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_results = pa.array(
            map(self._function, new_words), self._results.type, size=len(new_words)
        )
        self._words, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, new_results]
        )
        results = self._results.take(encoded.indices[n_cached:])
        while self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
