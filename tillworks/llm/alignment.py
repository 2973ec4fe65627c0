"""Linear-space Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best local alignment of an item: its ``score`` and its word span in the passage, ``start`` to ``stop``."""

    score: int
    start: int
    stop: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the earliest end in the item, then in the passage."""
    score, item_stop, passage_stop = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(
        item[:item_stop][::-1], passage[:passage_stop][::-1]
    )
    return Alignment(score, passage_stop - length, passage_stop)


def can_reach_score(item: np.ndarray, passage: np.ndarray, min_score: float) -> bool:
    """Check ``min_score`` against an upper bound that counts every shared word as a match, regardless of position."""
    return (
        _max_subarray_sum(np.isin(passage, item)) >= min_score
        and _max_subarray_sum(np.isin(item, passage)) >= min_score
    )


def _max_subarray_sum(matches: np.ndarray) -> int:
    prefix_sums = np.append(0, np.where(matches, MATCH, max(MISMATCH, GAP))).cumsum()
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    best = (0, 0, 0)
    for item_stop, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] + GAP, 0),
        )
        # The gap penalty is linear, so the best score from the cells to the left is a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[passage_stop := row.argmax()] > best[0]:
            best = int(row[passage_stop]), item_stop, int(passage_stop)
    return best
