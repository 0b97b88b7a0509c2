"""Smith-Waterman local alignment of word sequences, one vectorised row at a time."""

from typing import NamedTuple

import numpy as np

# Match score, mismatch penalty and gap (insertion or deletion) penalty, per word.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``start:end`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using memory linear in the passage length."""
    score, query_end, end = _best_cell(query, passage)
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the scoring matrix."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for row_index, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # Adding the cumulative gap costs turns the horizontal recurrence into a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        col_index = int(row.argmax())
        if row[col_index] > best[0]:
            best = (int(row[col_index]), row_index, col_index)
    return best
