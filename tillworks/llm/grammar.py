"""Re-Pair grammar compression of integer sequences (Larsson and Moffat, "Off-line dictionary-based compression").

The original algorithm replaces one pair at a time. This version replaces all frequent pairs in each pass, resolving
overlaps in favor of the more frequent pair, which the original would have replaced first. This needs a few vectorized
passes instead of one iteration per rule. Passes repeat until no pair is frequent enough to become a rule.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, run_offsets, splitmix64

# Storing a rule costs about as much as storing this many symbols.
MIN_PAIR_FREQUENCY = 5


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``terminals`` are ids. Symbol ``terminals + i`` expands to ``rules[i]`` (``lengths[i]`` ids)."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.append(1, self.lengths).take(
            symbols - (self.terminals - 1), mode="clip"
        )

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode the ``start:stop`` slice of the ids encoded by ``symbols``, expanding only the rules needed."""
        lengths = self.lengths_of(symbols)
        offsets = lengths_to_offsets(lengths)[:-1]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        if start >= stop or first >= last:
            return np.empty(0, np.uint32)
        base_offset = offsets[first]
        symbols = symbols[first:last]
        offsets = offsets[first:last] - base_offset
        ids = np.empty(offsets[-1] + lengths[last - 1], np.uint32)
        left, right = np.ascontiguousarray(self.rules.T, np.int64)
        left_lengths = self.lengths_of(left)
        while len(symbols):
            # Nonterminals written here are overwritten by their left child in the next iteration.
            ids[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rule_indices = symbols[nonterminal_indices] - self.terminals
            offsets = offsets[nonterminal_indices]
            symbols = np.concatenate([left[rule_indices], right[rule_indices]])
            offsets = np.concatenate([offsets, offsets + left_lengths[rule_indices]])
        return ids[start - base_offset : stop - base_offset]


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Return a grammar and the symbols that expand to ``ids``. All ids must be below 2**31."""
    symbols = ids.astype(np.uint32)
    grammar = Grammar(
        int(symbols.max(initial=0)) + 1,
        np.empty((0, 2), np.int64),
        np.empty(0, np.int64),
    )
    # Symbols form a doubly linked list, each stored at the position of its first id.
    next_pos = np.arange(1, len(ids) + 1)
    prev_pos = np.arange(-1, len(ids))
    is_active = np.ones(len(ids), bool)
    positions = np.arange(len(ids) - 1)
    while True:
        alphabet_size = grammar.terminals + len(grammar.rules)
        right_pos = next_pos[positions]
        pairs = (
            symbols[positions].astype(
                np.uint32 if alphabet_size <= 1 << 16 else np.uint64
            )
            * alphabet_size
            + symbols[right_pos]
        )
        overlaps = right_pos[:-1] == positions[1:]
        is_countable = _non_overlapping_mask(pairs, overlaps)
        if not len(frequent_pairs := _find_frequent_pairs(pairs[is_countable])):
            return grammar, symbols[is_active].astype(np.int64)
        ranks = _lookup_pair_ranks(pairs, frequent_pairs)
        is_frequent = ranks < len(frequent_pairs)
        selected = np.flatnonzero(
            is_frequent & is_countable & _locally_best_mask(ranks, overlaps)
        )
        # The top-ranked pair is never outranked by an overlapping pair, so every pass creates at least one rule.
        meets_threshold = (
            np.bincount(ranks[selected], minlength=len(frequent_pairs))
            >= MIN_PAIR_FREQUENCY
        )
        selected = selected[meets_threshold[ranks[selected]]]

        new_rules = np.column_stack(
            np.divmod(frequent_pairs[meets_threshold].astype(np.int64), alphabet_size)
        )
        lengths = np.append(grammar.lengths, grammar.lengths_of(new_rules).sum(axis=1))
        grammar = Grammar(
            grammar.terminals, np.concatenate([grammar.rules, new_rules]), lengths
        )
        left_pos = positions[selected]
        right_pos = right_pos[selected]
        symbols[left_pos] = (alphabet_size - 1 + np.cumsum(meets_threshold))[
            ranks[selected]
        ]
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        is_active[right_pos] = False

        # A pair's frequency never increases, so recount only the frequent pairs and those containing a new symbol.
        needs_recount = np.zeros(len(ids), bool)
        needs_recount[positions] = is_frequent
        needs_recount[left_pos] = next_pos[left_pos] < len(ids)
        needs_recount[prev_pos[left_pos[left_pos > 0]]] = True
        needs_recount[right_pos] = False
        positions = np.flatnonzero(needs_recount)


def _non_overlapping_mask(pairs: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return a mask that excludes every second pair in a run of one symbol, where identical pairs overlap."""
    repeat_indices = np.flatnonzero(overlaps & (pairs[1:] == pairs[:-1])) + 1
    offsets = run_offsets(repeat_indices - np.arange(len(repeat_indices)))
    mask = np.ones(len(pairs), bool)
    mask[repeat_indices] = (
        repeat_indices - np.repeat(repeat_indices[offsets[:-1]], np.diff(offsets))
    ) & 1
    return mask


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least `MIN_PAIR_FREQUENCY` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    # Shorten each run of equal pairs by MIN_PAIR_FREQUENCY - 1, which removes the infrequent pairs entirely.
    trimmed_pairs = sorted_pairs[MIN_PAIR_FREQUENCY - 1 :][
        sorted_pairs[MIN_PAIR_FREQUENCY - 1 :] == sorted_pairs[: 1 - MIN_PAIR_FREQUENCY]
    ]
    offsets = run_offsets(trimmed_pairs)
    frequent_pairs = trimmed_pairs[offsets[:-1]]
    # Break ties by hash. Otherwise a repeated sequence of ascending ids would have only one pair replaced per pass.
    return frequent_pairs[
        np.lexsort([splitmix64(frequent_pairs).astype(np.uint16), -np.diff(offsets)])
    ]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``, or ``len(frequent_pairs)`` if it is not found.

    The hash table does not probe. On a collision the more frequent pair keeps the slot, and the others are resolved
    recursively in a separate table.
    """
    key_bits = 8 * pairs.itemsize
    table_bits = (8 * len(frequent_pairs) + 1).bit_length()
    multiplier = pairs.dtype.type(
        splitmix64(np.array([len(frequent_pairs)]))[0] >> (64 - key_bits) | 1
    )
    table = np.full(1 << table_bits, len(frequent_pairs), np.int32)
    slots = frequent_pairs * multiplier >> (key_bits - table_bits)
    indices = np.arange(len(frequent_pairs), dtype=np.int32)
    np.minimum.at(table, slots, indices)
    candidate_ranks = table.take(
        (pairs * multiplier >> (key_bits - table_bits)).astype(np.intp)
    )
    ranks = np.where(
        np.append(frequent_pairs, pairs[:1]).take(candidate_ranks) == pairs,
        candidate_ranks,
        np.int32(len(frequent_pairs)),
    )
    if len(evicted := np.flatnonzero(table[slots] != indices)):
        has_collision = (
            np.bincount(table[slots[evicted]], minlength=len(frequent_pairs) + 1) > 0
        )
        unresolved = np.flatnonzero(
            has_collision.take(candidate_ranks) & (ranks != candidate_ranks)
        )
        ranks[unresolved] = np.append(evicted, len(frequent_pairs))[
            _lookup_pair_ranks(pairs[unresolved], frequent_pairs[evicted])
        ]
    return ranks


def _locally_best_mask(ranks: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that are not outranked by an overlapping neighbor."""
    mask = np.ones(len(ranks), bool)
    mask[1:] &= ~overlaps | (ranks[1:] <= ranks[:-1])
    mask[:-1] &= ~overlaps | (ranks[:-1] <= ranks[1:])
    return mask
