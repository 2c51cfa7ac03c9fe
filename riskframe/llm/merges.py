"""Exact byte-pair encoding of a single word by backtracking, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenation yields the same two tokens. It is therefore enough
to take the longest matching token and fall back to shorter ones when it is incompatible with its
neighbour.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick

NO_TOKEN = -1
PAIR_TABLE_SIZE = 1 << 16


class MergeTable:
    """BPE vocabulary built from an ``alphabet`` of characters and a list of ``merges``.

    Tokens are identified by rank: the alphabet comes first, followed by one token per merge.
    """

    def __init__(self, alphabet: Sequence[str], merges: Iterable[tuple[str, str]]):
        self.spellings = list(alphabet)
        self._n_letters = len(alphabet)
        self._parts: list[tuple[int, int] | None] = [None] * len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {char: rank for rank, char in enumerate(alphabet)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # A merge is unreachable if an earlier merge always applies across its token boundary.
            if None not in pair and self.compatible(*pair):
                ranks[left + right] = self._merged[pair] = len(self.spellings)
                self.spellings.append(left + right)
                self._parts.append(pair)

        self._lengths = [len(token_text) for token_text in self.spellings]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, rank in ranks.items():
            self._matcher.add_word(token_text, rank)
        self._matcher.make_automaton()
        self._next_shorter = [
            self._longest_matches(token_text[1:]).get(len(token_text) - 2, NO_TOKEN)
            for token_text in self.spellings
        ]
        # Precomputing every pair would take billions of entries, so cache results on demand.
        self._compatibility_table = lru_cache(PAIR_TABLE_SIZE)(self.compatible)

    def _longest_matches(self, word: str) -> dict[int, int]:
        """Map each end index to its longest matching token, which the automaton reports first."""
        return dict(reversed(list(self._matcher.iter(word))))

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge would apply across the boundary before both tokens are complete.

        Undoes the tokens' merges in reverse rank order and looks up each pair that is adjacent at
        the boundary. Between merges of equal rank, the leftmost applies first.
        """
        merge_ranks = self._merged
        token_parts = self._parts
        alphabet_size = self._n_letters
        rank_limit = len(token_parts)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left < alphabet_size and right < alphabet_size:
                return True
            if left > right:
                rank_limit, left = left, token_parts[left][1]
            else:
                rank_limit = right + 1
                right = token_parts[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word over the alphabet as token ranks, in time linear in its length.

        Tokens are selected from right to left. Each suffix has a unique encoding, so a boundary
        that has failed once is never retried.
        """
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatibility_table
        longest_matches = self._longest_matches(word)
        failed_boundaries = bytearray(len(word) + 1)
        tokens: list[int] = []
        end = len(word)
        token = longest_matches.get(end - 1)
        while end:
            if token == NO_TOKEN:
                failed_boundaries[end] = True
                last_token = tokens.pop()
                end += lengths[last_token]
                token = next_shorter[last_token]
            elif failed_boundaries[end - lengths[token]] or (
                tokens and not is_compatible(token, tokens[-1])
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                end -= lengths[token]
                token = longest_matches.get(end - 1)
        return tokens[::-1]
