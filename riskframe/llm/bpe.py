"""Encode text to token ids and decode it again with a byte-level BPE ``tokenizer.json``.

The output matches the tokenizers library with no special tokens added, truncation or padding.
That library is only used to normalise and pre-tokenize text outside the fast path; BPE merges are
applied by `MergeTable`. No shuffle is needed. The file is read on the driver and shipped with the
tasks, and each Python worker builds its lookup tables once.
"""

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from riskframe.functions.literals import quoted
from riskframe.llm.batches import (
    append_columns,
    lengths_to_offsets,
    from_byte_buffer,
    to_utf8_bytes,
)
from riskframe.llm.merges import MergeTable
from riskframe.llm.words import WORD_SLICE_BYTES, WordCache, split_words

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CODEPOINT_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(NON_PRINTABLE_BYTES)
}

# Config of a tokenizer that lowercases and drops whitespace. Its words can be encoded
# independently, and Latin ones need neither NFC normalisation nor a specific Unicode version.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
NON_LATIN_PATTERN = r"[^\x00-\u017f]"

# This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file, raising ValueError if it uses unsupported options."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    unsupported = [
        *(option for option in model_options if model.get(option)),
        *(
            option
            for option in token_options
            if any(token[option] for token in added_tokens)
        ),
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(config["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"{path} uses what is not supported: {', '.join(unsupported)}."
        )
    return definition


class Encoder:
    """Encodes text by extracting added tokens, pre-tokenizing into words and applying BPE."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        token_to_id = {
            self._spelling(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable(
            [chr(codepoint) for codepoint in range(512 if self._suffix else 256)],
            ((self._spelling(left), self._spelling(right)) for left, right in merges),
        )
        self._ids = [token_to_id[token] for token in self._table.spellings]

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_added = re.compile(f"({added_pattern})").split
        self._is_unusual = re.compile(f"{NON_LATIN_PATTERN}|{added_pattern}").search
        self._latin_words = regex.compile(WORD_PATTERN).findall
        self._dividing_marks = "".join(
            set(punctuation).difference("'", *self._added)
        ).encode()
        empty_vocab_config = config | {"model": model | {"vocab": {}, "merges": []}}
        self._splitter = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self._drops_spaces = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._added))
        )
        encode_part = self._encode_chunk if self._drops_spaces else self._encode_word
        self._ids_of_parts = WordCache(encode_part, pa.list_(pa.int32()))

    def _spelling(self, token: str) -> str:
        """Convert a token to one character per byte, offsetting an end-of-word byte by 256."""
        if self._suffix and token.endswith(self._suffix) and token != self._suffix:
            return _mark_word_end(
                token.removesuffix(self._suffix).translate(CODEPOINT_TO_BYTE)
            )
        return token.translate(CODEPOINT_TO_BYTE)

    def _words(self, text: str) -> list[bytes]:
        """Pre-tokenize any text into words, prefixing added tokens with `ADDED_TOKEN_MARKER`."""
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        words = []
        for part in self._split_at_added(text):
            if part in self._added:
                words.append(ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pre_tokens = (
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
                words += [
                    word.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                    for word in pre_tokens
                ]
        return words

    def _encode_word(self, word: bytes) -> list[int]:
        if word.startswith(ADDED_TOKEN_MARKER):
            return [self._added[word[1:].decode()]]
        symbols = word.decode("latin-1")
        ranks = self._table.encode(_mark_word_end(symbols) if self._suffix else symbols)
        return [self._ids[rank] for rank in ranks]

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        """Encode a chunk that contains no spaces, usually a single alphabetic word."""
        text = chunk.decode(errors="replace")
        lowercased = text.lower()
        if self._is_unusual(text):
            words = self._words(text)
        elif lowercased.isalpha():
            return self._encode_word(lowercased.encode())
        else:
            words = map(str.encode, self._latin_words(lowercased))
        return [token_id for word in words for token_id in self._encode_word(word)]

    def _lower_early(self, texts: pa.BinaryArray) -> pa.Array:
        """Lowercase ASCII to reduce distinct chunks, unless the texts contain an added token."""
        lowercased = pc.ascii_lower(texts.view(pa.string()))
        added_tokens = pc.ascii_lower(
            pa.array(list(self._added), pa.string())
        ).to_pylist()
        has_added_token = any(
            pc.match_substring_regex(lowercased, re.escape(token)).true_count
            for token in added_tokens
        )
        return texts if has_added_token else lowercased

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if self._drops_spaces:
            parts, offsets = split_words(self._lower_early(texts), self._dividing_marks)
        else:
            words = (
                self._words(text.decode(errors="replace")) for text in texts.to_pylist()
            )
            words_by_text = pa.array(words, pa.list_(pa.binary()), size=len(texts))
            parts = words_by_text.values
            offsets = words_by_text.offsets
        ids = self._ids_of_parts(parts)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + 256)


class Decoder:
    """Decodes ids to text by copying tokens from a contiguous buffer using an offset table."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._restores_bytes = config["decoder"] is not None
        # All out-of-vocabulary ids map to the last entry, which is empty.
        self._unknown = max(id_to_token) + 1
        entries = [
            self._entry(id_to_token[token_id]) if token_id in id_to_token else b""
            for token_id in range(self._unknown + 1)
        ]
        self._table = from_byte_buffer(
            b"".join(entries), lengths_to_offsets(list(map(len, entries)))
        )

    def _entry(self, token: str) -> bytes:
        """Return a token's bytes; with no decoder configured, tokens are space-joined as is."""
        if not self._restores_bytes:
            return b" " + token.encode()
        symbols = token.translate(CODEPOINT_TO_BYTE)
        return symbols.encode("latin-1") if max(symbols) <= "\xff" else token.encode()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        entries = self._table.take(
            np.where(flat_ids < 0, self._unknown, flat_ids.clip(max=self._unknown))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, entries), b"")
        if self._restores_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=1)
def decoder_for(definition: str) -> Decoder:
    return Decoder(definition)


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text column with ``ids``, an int array of the full text's token ids.

    Null or empty text gives an empty array, and invalid UTF-8 is treated as U+FFFD. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode_batch(texts: pa.Array) -> Sequence:
        return [encoder_for(definition).encode(texts)]

    schema = "ids array<int>"
    return append_columns(
        docs,
        [to_utf8_bytes(text_col)],
        encode_batch,
        schema,
        [text_col],
        WORD_SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Replace the ids column with the ``decoded`` text, including special tokens.

    A null array gives an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition = read_tokenizer(tokenizer_path)

    def decode_batch(ids: pa.Array) -> Sequence:
        return [decoder_for(definition).decode(ids)]

    ids = col(quoted(ids_col))
    return append_columns(
        encoded_df, [ids], decode_batch, "decoded string", drop=[ids_col]
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text, replacing the text column with ``ids`` and ``decoded``."""
    definition = read_tokenizer(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> Sequence:
        ids = encoder_for(definition).encode(texts)
        return [ids, decoder_for(definition).decode(ids)]

    schema = "ids array<int>, decoded string"
    return append_columns(
        docs,
        [to_utf8_bytes(text_col)],
        round_trip_batch,
        schema,
        [text_col],
        WORD_SLICE_BYTES,
    )
