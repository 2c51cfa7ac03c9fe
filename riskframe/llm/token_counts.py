"""Count greedy WordPiece tokens in a single pass per word, without materializing the tokens.

The vocabulary is stored as a trie with failure links (Song et al., "Fast WordPiece Tokenization",
2021). When the next character has no transition, the failure link points to the node for the
unmatched suffix, and a precomputed count gives the number of longest-match tokens popped along
the way. No character is read twice.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path
from string import punctuation

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskframe.llm.batches import append_columns, to_utf8_bytes
from riskframe.llm.words import WORD_SLICE_BYTES, WordCache, split_words, sum_by_offsets

CONTINUATION_PREFIX = "##"
SENTENCEPIECE_SPACE = "▁"

# A word is a single punctuation character or a run of non-punctuation, non-whitespace characters.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[^\s{PUNCTUATION}]+|[{PUNCTUATION}]")

WORD_ROOT, CONTINUATION_ROOT, DEAD = 0, 1, -1


class LongestMatchAutomaton:
    """Counts the tokens in a word. Continuation pieces in the vocabulary are prefixed with ``##``."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure = [DEAD] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([WORD_ROOT, CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = CONTINUATION_ROOT, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = CONTINUATION_ROOT if is_continuation else WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """Consume one character and return the next node and the number of tokens popped."""
        n_popped = 0
        while node != DEAD:
            if character in self._edges[node]:
                return self._edges[node][character], n_popped
            n_popped += self._popped[node]
            node = self._failure[node]
        return DEAD, n_popped

    def count(self, word: str) -> int | None:
        """Return the number of tokens in a non-empty word, or None if greedy matching fails."""
        node, n_tokens = WORD_ROOT, 0
        for character in word:
            node, n_popped = self._step(node, character)
            n_tokens += n_popped
        while node not in (CONTINUATION_ROOT, DEAD):
            n_tokens += self._popped[node]
            node = self._failure[node]
        return None if node == DEAD else n_tokens


@lru_cache(maxsize=1)
def _get_token_counter(pieces: tuple[str, ...]) -> WordCache:
    """Return a cached counter of the words, tokens and unknown words in each text chunk."""
    automaton = LongestMatchAutomaton(pieces)

    def count_chunk(chunk: bytes) -> tuple[int, int, int]:
        text = chunk.decode(errors="replace")
        counts = [
            automaton.count(word)
            for word in ([text] if text.isalnum() else WORD_PATTERN.findall(text))
        ]
        return (
            len(counts),
            sum([n_tokens or 1 for n_tokens in counts]),
            counts.count(None),
        )

    return WordCache(count_chunk, pa.list_(pa.int32(), 3))


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary from a WordPiece ``.json``, SentencePiece ``.model`` or plain text file.

    Plain text files list one piece per line. SentencePiece marks word-initial pieces, so unmarked
    pieces are converted to continuations. Its single-character pieces may appear at any position.
    """
    if path.endswith(".json"):
        return list(
            json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
        )
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(SENTENCEPIECE_SPACE)
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if is_special or not stripped:
            continue
        pieces.add(CONTINUATION_PREFIX + piece if piece == stripped else stripped)
        if len(stripped) == 1:
            pieces.add(stripped)
    return sorted(pieces)


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    Text is split on whitespace and punctuation, with no truncation, word length limit or case
    folding. A word that cannot be tokenized counts as one unknown token. Null or empty text has
    zero counts. Rows are processed independently, so duplicates are preserved and empty input
    returns an empty DataFrame.
    """
    vocabulary = tuple(pieces)

    def count_batch(texts: pa.Array) -> Sequence:
        chunks, offsets = split_words(texts, punctuation.encode())
        counts = (
            _get_token_counter(vocabulary)(chunks).flatten().to_numpy().reshape(-1, 3)
        )
        return [sum_by_offsets(column, offsets) for column in counts.T]

    schema = "n_words long, n_tokens long, n_unknown long"
    return append_columns(
        docs,
        [to_utf8_bytes(text_col)],
        count_batch,
        schema,
        [text_col],
        WORD_SLICE_BYTES,
    )
