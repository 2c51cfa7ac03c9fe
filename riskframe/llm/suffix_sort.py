"""Non-recursive suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", 2016).

Phase 1 sorts suffixes into groups with the same longest Lyndon prefix. Suffixes are initially
grouped by first byte, and groups are processed in descending order. Each group's prefix is
appended to the prefix of every member's previous smaller suffix, which moves that suffix into a
new, higher group. Phase 2 induces the order within each group by following the same pointers from
suffixes that are already sorted.

Both phases are sequential within a text. Since a task holds thousands of short texts, the work is
vectorized across texts: each NumPy operation processes the current group of every text.
"""

import numpy as np

from riskframe.llm.batches import expand_ranges, run_lengths, find_run_starts


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as indices into ``data``."""
    # Prepend a sentinel smaller than any byte to each text. A text then occupies the same index
    # range in the suffix array as in the input, and its sentinel sorts to its own index.
    bounds = offsets + np.arange(len(offsets))
    sentinels, ends = bounds[:-1], bounds[1:]
    text_ids = np.repeat(np.arange(len(sentinels), dtype=np.int32), ends - sentinels)
    symbols = np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    groups = _SuffixGroups(text_ids.astype(np.int64) * 257 + symbols)
    previous_smaller = _group_by_lyndon_prefix(groups, sentinels, ends)
    suffix_array = _induce_suffix_order(groups.of, previous_smaller, sentinels, ends)
    return np.delete(suffix_array - text_ids - 1, sentinels)


class _SuffixGroups:
    """An ordered partition of suffix positions. A group's ID is its first slot in the suffix array.

    Members are stored in text order in an append-only pool. Deletion is lazy: a member that moves
    to another group leaves a stale entry in its old list, which is skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        n_positions = len(keys)
        order = np.argsort(keys, kind="stable")
        group_starts = find_run_starts(keys[order])
        self.of, self.ending_at, self._size, self._listed_at, self._n_listed = np.zeros(
            (5, n_positions + 1), np.int32
        )
        self._pool = np.empty(2 * n_positions, np.int32)
        self._pool_used = 0
        self._create(
            group_starts, run_lengths(group_starts, n_positions), order, group_starts
        )

    def _create(self, group_ids, sizes, members, member_offsets) -> None:
        self.of[members] = np.repeat(group_ids, sizes)
        self.ending_at[group_ids + sizes] = group_ids
        self._size[group_ids] = self._n_listed[group_ids] = sizes
        self._listed_at[group_ids] = self._pool_used + member_offsets
        self._pool[self._pool_used : self._pool_used + len(members)] = members
        self._pool_used += len(members)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        n_entries = self._n_listed[group_ids]
        entries = self._pool[
            expand_ranges(self._listed_at[group_ids], n_entries)
        ].astype(np.intp)
        return entries[self.of[entries] == np.repeat(group_ids, n_entries)]

    def promote(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Split positions off the end of their groups, creating one new group per rank."""
        old_ids = self.of[positions].astype(np.intp)
        keys = old_ids << 32 | ranks
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        old_ids = old_ids[order]
        old_starts = find_run_starts(old_ids)
        new_starts = find_run_starts(keys[order])
        n_moved = run_lengths(old_starts, len(old_ids))
        split_ids = old_ids[old_starts]
        n_remaining = self._size[split_ids] - n_moved
        self._size[split_ids] = n_remaining
        self.ending_at[(split_ids + n_remaining)[n_remaining > 0]] = split_ids[
            n_remaining > 0
        ]
        new_ids = expand_ranges(split_ids + n_remaining, n_moved)[new_starts]
        self._create(
            new_ids, run_lengths(new_starts, len(old_ids)), positions, new_starts
        )


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Refine ``groups`` in place and return each position's nearest predecessor in a lower group.

    Positions are removed from a doubly linked list once their group is processed, so the left
    neighbour of a run of members is the previous smaller position for the whole run.
    """
    positions = np.arange(len(groups.of), dtype=np.int32)
    left, right = positions - 1, positions + 1
    previous_smaller = np.zeros_like(positions)
    current_groups = ends
    while True:
        current_groups = groups.ending_at[current_groups].astype(np.intp)
        is_active = current_groups > sentinels
        current_groups = current_groups[is_active]
        sentinels = sentinels[is_active]
        if not len(current_groups):
            return previous_smaller
        members = groups.members(current_groups)
        predecessors = left[members].astype(np.intp)
        run_starts = np.flatnonzero(
            np.concatenate(((True,), predecessors[1:] != members[:-1]))
        )
        run_sizes = run_lengths(run_starts, len(members))
        parents = predecessors[run_starts]
        successors = right[members[run_starts + run_sizes - 1]]
        previous_smaller[members] = np.repeat(parents, run_sizes)
        right[parents], left[successors] = successors, parents
        groups.promote(parents, run_sizes)


def _induce_suffix_order(
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    sentinels: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Build the suffix array, ordering each group's members by the suffix after their prefix.

    Suffixes are visited in ascending order, starting with the empty suffix. The positions whose
    prefix ends just before a suffix are found by following ``previous_smaller`` pointers from the
    position preceding that suffix.
    """
    suffix_array = np.arange(len(group_ids) - 1, dtype=np.int32)
    next_free_slot = suffix_array.copy()
    is_placed = np.zeros(len(suffix_array), bool)
    is_placed[sentinels] = True
    cursor = sentinels.copy()
    last_slot = ends - 1
    position = ends - 1
    while len(position):
        pending = position[~is_placed[position]]
        pending_groups = group_ids[pending].astype(np.intp)
        slots = next_free_slot[pending_groups]
        suffix_array[slots], next_free_slot[pending_groups], is_placed[pending] = (
            pending,
            slots + 1,
            True,
        )
        position = previous_smaller[position].astype(np.intp)
        chain_ended = is_placed[position]
        cursor += chain_ended
        is_active = cursor <= last_slot
        if not is_active.all():
            cursor = cursor[is_active]
            last_slot = last_slot[is_active]
            position = position[is_active]
            chain_ended = chain_ended[is_active]
        position = np.where(chain_ended, suffix_array[cursor] - 1, position)
    return suffix_array
