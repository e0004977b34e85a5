"""Exact comparison of shingle sets in bounded-size tiles. Links are counted, not emitted as pairs.

For a threshold p/q, sets A and B are linked when (|A| + |B|)(q - p) >= |A xor B|(q + p). The
distance |A xor B| is unchanged if both are replaced by their symmetric differences from any third
set. Each set therefore has its own ``slack``, and two sets are linked when their slacks plus a
fixed gain per shared shingle sum to at least 0.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from hazeline.llm.jaccard.groups import find_component_roots

# Minimum weight of a set in a block, which bounds the number of pairs in a tile.
MIN_SET_WEIGHT = 768
# A shingle is counted by dense matrix multiplication if more than one in this many pairs share it.
DENSE_RATIO = 256
VALUES_PER_STEP = 2**20

SET_COLUMNS = ("group_id", "doc_id", "copies", "slack", "shingles")


def weight(size: Column) -> Column:
    """Return the block capacity used by a set of ``size`` shingles."""
    return F.greatest(size, F.lit(MIN_SET_WEIGHT))


def compute_slack(size: Column, distance: Column, threshold: Fraction) -> Column:
    """Compute the slack of a set of ``size`` shingles encoded as ``distance`` differences."""
    p, q = threshold.as_integer_ratio()
    return size.cast("long") * (q - p) - distance.cast("long") * (q + p)


def gain_per_shared_shingle(threshold: Fraction) -> int:
    """Return the amount that one shared shingle adds to a pair's slack."""
    return 2 * sum(threshold.as_integer_ratio())


def compare_groups(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Run ``compare_tiles`` on groups that each fit in a single tile."""
    size = F.size("shingles")
    with_slack_df = sets_df.withColumn("slack", compute_slack(size, size, threshold))
    tiles_df = with_slack_df.selectExpr(
        *SET_COLUMNS, "0 AS block", "0 AS first_block", "0 AS second_block"
    )
    return compare_tiles(tiles_df, threshold)


def compare_tiles(tiles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return rows of ``doc_id``, an ``anchor`` connected to it, and a partial count of ``links``.

    A set's counts sum to the total ``copies`` of the other sets it is linked to. The edges from
    ``doc_id`` to ``anchor`` form the same connected components as the links.
    """
    gain = gain_per_shared_shingle(threshold)
    return tiles_df.groupBy("group_id", "first_block", "second_block").applyInArrow(
        lambda tile: _compare_tile(tile, gain), "doc_id long, anchor long, links long"
    )


def _compare_tile(tile: pa.Table, gain: int) -> pa.Table:
    """Count the links between a tile's two blocks, or within its single block."""
    ids, copies, slack, block = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "slack", "block")
    )
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    left = np.flatnonzero(block == first_block)
    right = np.flatnonzero(block == second_block)
    overlaps = _count_overlaps(
        *from_list_array(tile["shingles"].combine_chunks()), left, right
    )
    is_linked = slack[left, None] + slack[right] + gain * overlaps >= 0
    if first_block == second_block:
        np.fill_diagonal(is_linked, False)

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    rows, columns = np.nonzero(is_linked)
    anchors = ids[find_component_roots(len(ids), left[rows], right[columns])]
    has_links = link_counts > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "anchor": anchors[has_links],
            "links": link_counts[has_links],
        }
    )


@dataclass(frozen=True)
class _IncidenceMatrix:
    """Sparse set-by-shingle matrix of ``count`` sets, in COO format sorted by shingle index."""

    count: int
    sets: np.ndarray
    shingles: np.ndarray

    def matrix(self, shingle_ids: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(self.shingles, [shingle_ids, shingle_ids + 1])
        matrix = np.zeros((self.count, len(shingle_ids)), np.float32)
        matrix[
            self.sets[concat_ranges(starts, ends - starts)],
            offsets_to_segment_ids(lengths_to_offsets(ends - starts)),
        ] = 1
        return matrix


def _count_overlaps(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_sets: np.ndarray,
    right_sets: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each left and right set. Counts for self-pairs are not valid."""
    order = np.argsort(shingles)
    set_ids = offsets_to_segment_ids(offsets)[order]
    shingles = shingles[order]
    shingle_ids = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    frequencies = np.bincount(shingle_ids)

    def build_incidence_matrix(sets: np.ndarray) -> _IncidenceMatrix:
        row_indices = np.full(len(offsets) - 1, -1)
        row_indices[sets] = np.arange(len(sets))
        mask = (row_indices[set_ids] >= 0) & (frequencies[shingle_ids] > 1)
        return _IncidenceMatrix(
            len(sets), row_indices[set_ids[mask]], shingle_ids[mask]
        )

    left = build_incidence_matrix(left_sets)
    right = build_incidence_matrix(right_sets)
    right_frequencies = np.bincount(right.shingles, minlength=len(frequencies))
    pair_counts = (
        np.bincount(left.shingles, minlength=len(frequencies)) * right_frequencies
    )
    is_dense = pair_counts * DENSE_RATIO > left.count * right.count
    overlaps = np.zeros((left.count, right.count), np.int64)

    dense_shingles = np.flatnonzero(is_dense)
    for chunk in _chunk_by_cost(
        dense_shingles, np.full(len(dense_shingles), left.count + right.count)
    ):
        overlaps += (left.matrix(chunk) @ right.matrix(chunk).T).astype(np.int64)
    sparse_entries = np.flatnonzero(~is_dense[left.shingles])
    for chunk in _chunk_by_cost(
        sparse_entries, right_frequencies[left.shingles[sparse_entries]]
    ):
        counts = right_frequencies[left.shingles[chunk]]
        right_matches = right.sets[
            concat_ranges(np.searchsorted(right.shingles, left.shingles[chunk]), counts)
        ]
        np.add.at(
            overlaps.ravel(),
            np.repeat(left.sets[chunk], counts) * right.count + right_matches,
            1,
        )
    return overlaps


def _chunk_by_cost(items: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Split items into consecutive chunks that cost about ``VALUES_PER_STEP`` each."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // VALUES_PER_STEP)) + 1
    return np.split(items, split_points) if len(items) else []
