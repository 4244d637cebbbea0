"""Local alignment of two word sequences (Smith and Waterman, 1981), in linear memory."""

from __future__ import annotations

import numpy as np

from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


def find_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, item_end, passage_end)`` for the first highest-scoring local alignment."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0, 0, 0
    for item_end, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # With a linear gap penalty, the horizontal gap recurrence reduces to a cumulative maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def find_alignment_start(
    item: np.ndarray, passage: np.ndarray, item_end: int, passage_end: int
) -> int:
    """Return the start offset in the passage of the alignment from :func:`find_alignment_end`."""
    _, _, length = find_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return passage_end - length
