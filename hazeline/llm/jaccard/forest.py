"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a sorted table.

In each tree, a set's path is a sequence of labels, one per min-hash, packed into a single integer.
Sorting by path flattens the trie so that every subtree is a contiguous range of rows. Each set's
search starts at the leaves and shortens the required prefix until the target recall is reached.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Batches, map_arrow_batches
from hazeline.llm.jaccard.storage import store
from hazeline.llm.words import GOLDEN_RATIO_64

TREE_HEIGHT = 6
LABEL_BITS = 10
ENTRY_SCHEMA = "tree int, path long, depth int, doc_id long"


@dataclass(frozen=True)
class Forest:
    """A forest of ``trees`` tries that finds a pair at ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    trees: int
    seed: int

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if (1 - self.threshold) ** self.trees > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall}"
            )

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's signature: its path in every tree and its search prefix length."""
        min_hashes = self._min_hashes(shingles, offsets)
        labels = min_hashes.astype(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(
            64 - LABEL_BITS
        )
        paths = np.sum(
            labels.astype(np.int64) << _prefix_shift(np.arange(1, TREE_HEIGHT + 1)),
            axis=2,
        )
        return paths, self._depths(min_hashes / 2**32, np.diff(offsets))

    def _min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.trees * TREE_HEIGHT, dtype=np.uint32) | 1
        )
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in multipliers
        ]
        return np.transpose(min_hashes).reshape(-1, self.trees, TREE_HEIGHT)

    def _depths(self, min_hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Shorten each set's prefix until a match at the threshold meets the target recall.

        A subset matches each label with probability equal to the threshold. A superset matches a
        label unless one of its extra shingles hashes lower, so a set whose min-hashes happen to be
        large needs a shorter prefix than others.
        """
        extra_shingles = sizes[:, None, None] * (1 / self.threshold - 1)
        superset_match_probability = np.cumprod(
            (1 - min_hashes) ** extra_shingles, axis=2
        )
        depths = np.full(len(sizes), TREE_HEIGHT, np.int32)
        for depth in range(TREE_HEIGHT, 1, -1):
            miss_probability = np.maximum(
                (1 - self.threshold**depth) ** self.trees,
                np.prod(1 - superset_match_probability[:, :, depth - 1], axis=1),
            )
            depths[(depths == depth) & (miss_probability > 1 - self.recall)] -= 1
        return depths


def build_candidate_edges(signatures_df: DataFrame) -> DataFrame:
    """Build edges ``a, b`` that connect each set to all sets matching its prefix in any tree.

    Every set in a searched subtree gets an edge to the subtree's smallest id, giving at most one
    edge per set and tree instead of all pairs. The tries are range-partitioned evenly, even within
    a skewed subtree. Subtrees split across boundaries are then merged from one row per path and
    batch.
    """
    min_depth = signatures_df.agg(F.min("depth")).first()[0] or TREE_HEIGHT
    sort_columns = ("tree", "path", "depth", "doc_id")
    entries_df = signatures_df.select(
        F.posexplode("paths").alias("tree", "path"), "depth", "doc_id"
    )

    def assign_anchors(batches: Batches) -> Batches:
        for batch in batches:
            anchors = _find_anchor_ids(batch)
            subtree_ids = np.cumsum(_is_subtree_start(batch, min_depth))
            may_be_split = np.isin(
                subtree_ids, subtree_ids[[0, -1]]
            ) & _is_subtree_start(batch, TREE_HEIGHT)
            annotated = batch.append_column("anchor", pa.array(anchors))
            annotated = annotated.append_column("may_be_cut", pa.array(may_be_split))
            yield annotated.filter(
                may_be_split | (anchors != batch["doc_id"].to_numpy())
            )

    def merge_split_subtree(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("path")
        return pa.table(
            {"doc_id": subtree["doc_id"], "anchor": _find_anchor_ids(subtree)}
        )

    sorted_df = entries_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    anchors_df = map_arrow_batches(
        sorted_df, assign_anchors, f"{ENTRY_SCHEMA}, anchor long, may_be_cut boolean"
    )
    anchors_df = store(anchors_df, "forest", like=signatures_df)
    boundary_edges_df = (
        anchors_df.filter("may_be_cut")
        .groupBy("tree", F.shiftright("path", _prefix_shift(min_depth)))
        .applyInArrow(merge_split_subtree, "doc_id long, anchor long")
    )
    return (
        anchors_df.select("doc_id", "anchor")
        .union(boundary_edges_df)
        .toDF("a", "b")
        .filter("a != b")
    )


def _prefix_shift(depth):
    return LABEL_BITS * (TREE_HEIGHT - depth)


def _is_subtree_start(entries: pa.RecordBatch | pa.Table, depth: int) -> np.ndarray:
    """Return whether each sorted entry is the first with its prefix of ``depth`` labels."""
    prefixes = entries["path"].to_numpy() >> _prefix_shift(depth)
    is_boundary = (np.diff(prefixes) != 0) | (np.diff(entries["tree"].to_numpy()) != 0)
    return np.concatenate([[True], is_boundary])


def _find_anchor_ids(entries: pa.RecordBatch | pa.Table) -> np.ndarray:
    """For each sorted entry, find the smallest id in the largest searched subtree containing it."""
    depths = entries["depth"].to_numpy()
    is_group_start = np.ones(len(depths), bool)
    for depth in np.unique(depths):
        is_start = _is_subtree_start(entries, depth)
        subtree_ids = np.cumsum(is_start)
        is_group_start &= is_start | ~np.isin(
            subtree_ids, subtree_ids[depths <= depth], kind="table"
        )
    min_ids = np.minimum.reduceat(
        entries["doc_id"].to_numpy(), np.flatnonzero(is_group_start)
    )
    return min_ids[np.cumsum(is_group_start) - 1]
