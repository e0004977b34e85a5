"""Vectorized Smith-Waterman local alignment of one word sequence against many passages."""

import numpy as np

from hazeline.llm.batches import lengths_to_offsets, offsets_to_segment_ids

MATCH, MISMATCH, GAP = 2, 1, 1


def smith_waterman(
    query: np.ndarray, passage_words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's best local alignment score against ``query``, with its start and end.

    A matching word scores ``MATCH``, a substitution costs ``MISMATCH``, and an insertion or
    deletion costs ``GAP``. Ties are broken by the latest start, then the shortest span.

    The passages' scoring matrices are concatenated horizontally and filled one row at a time. Each
    cell packs ``score * scale + start``, so taking the maximum score also propagates its start.
    """
    column_offsets = lengths_to_offsets(np.diff(offsets) + 1)
    passage_ids = offsets_to_segment_ids(column_offsets)
    positions = np.arange(column_offsets[-1]) - column_offsets[passage_ids]
    padded_words = np.zeros(column_offsets[-1], np.int64)
    padded_words[positions > 0] = passage_words
    scale = positions.max() + 1
    # With this bias, a cumulative maximum applies gap penalties without leaking across passages.
    gap_bias = (
        np.arange(column_offsets[-1]) * GAP + passage_ids * MATCH * len(query)
    ) * scale

    row, column_max = positions, positions.copy()
    for word in query:
        diagonal = np.roll(row, 1) + np.where(
            padded_words == word, MATCH * scale, -MISMATCH * scale
        )
        diagonal[column_offsets[:-1]] = 0
        row = np.maximum(np.maximum(diagonal, row - GAP * scale), positions)
        row = np.maximum.accumulate(row + gap_bias) - gap_bias
        np.maximum(column_max, row, out=column_max)
    passage_max = np.maximum.reduceat(column_max, column_offsets[:-1])
    ends = np.minimum.reduceat(
        np.where(column_max == passage_max[passage_ids], positions, scale),
        column_offsets[:-1],
    )
    return passage_max // scale, passage_max % scale, ends
