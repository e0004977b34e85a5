"""Random forest training and scoring on one shard of one city's rows.

A tree is stored as two arrays of nodes in level order. ``features`` holds each node's split
feature, or ``LEAF``. ``numbers`` holds a split's threshold or a leaf's mean label. The k-th split
leads to node ``2k`` for values above its threshold, and to ``2k - 1`` otherwise.

Spark supplies the bin edges and all random draws. Each tree table holds all trees of one city.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
# Tree predictions are summed in fixed point, as integer multiples of this unit.
VOTE_UNIT = 2.0**-24

TREE_DDL = "cityname STRING, tree INT, features ARRAY<TINYINT>, numbers ARRAY<DOUBLE>"
HISTOGRAM_DDL = "cityname STRING, cell BIGINT, n DOUBLE, total DOUBLE"


class TreeLevel(NamedTuple):
    """The nodes of all trees at one depth, ordered by tree."""

    tree: np.ndarray
    feature: np.ndarray
    number: np.ndarray

    def descend(
        self, node: np.ndarray, values: np.ndarray, row_offset: np.ndarray
    ) -> np.ndarray:
        """Return the child node of each row at a split; its values start at ``row_offset``."""
        left_child = 2 * np.cumsum(self.feature != LEAF) - 2
        return left_child[node] + (
            values[row_offset + self.feature[node]] > self.number[node]
        )


class ForestBuilder:
    """A city's partially grown forest. Nodes in the last level may still be split."""

    def __init__(self, trees: pa.Table, feature_subsets: Sequence[Sequence[int]]):
        trees = trees.sort_by("tree")
        self.names = trees.select(["cityname", "tree"])
        self.levels = _deserialize_levels(trees)
        edges = trees["edges"][0].as_py()
        self.edges = np.full((len(edges), max(map(len, edges))), np.inf)
        for padded, feature_edges in zip(self.edges, edges):
            padded[: len(feature_edges)] = feature_edges
        self._feature_subsets = np.array(feature_subsets)
        self._drawn_subsets = _flatten_to_numpy(trees["subsets"]).reshape(
            len(trees), -1
        )

    def tried(self) -> np.ndarray:
        """Return the candidate split features for each node in the last level."""
        tree = self.levels[-1].tree
        tree_sizes = np.bincount(np.concatenate([level.tree for level in self.levels]))
        node_index = (
            tree_sizes[tree] - np.cumsum(np.bincount(tree))[tree] + np.arange(len(tree))
        )
        return self._feature_subsets[self._drawn_subsets[tree, node_index]]

    def split(
        self, candidates: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
    ) -> bool:
        """Split each last-level node to maximize variance reduction; return False if none gains.

        ``counts`` and ``label_sums`` have one cell per node, candidate feature and bin. Ties are
        broken by the highest threshold, then by the highest feature index.
        """
        num_bins = self.edges.shape[1]
        cum_n, cum_sum = (
            hist.reshape(-1, num_bins).cumsum(axis=1) for hist in (counts, label_sums)
        )
        frontier = self.levels[-1]
        node_n, node_sum = (
            hist[:: candidates.shape[1], -1] for hist in (cum_n, cum_sum)
        )
        np.divide(node_sum, node_n, out=frontier.number, where=node_n > 0)

        cell = np.flatnonzero((counts > 0) & (cum_n < cum_n[:, -1:]).ravel())
        candidate = cell // num_bins
        left_n = cum_n.ravel()[cell]
        left_sum = cum_sum.ravel()[cell]
        right_n = cum_n[:, -1][candidate] - left_n
        left_mean = left_sum / left_n
        right_mean = (cum_sum[:, -1][candidate] - left_sum) / right_n
        gain = left_n * right_n * (right_mean - left_mean) * (right_mean - left_mean)

        node = candidate // candidates.shape[1]
        max_gain = np.zeros(len(candidates))
        np.maximum.at(max_gain, node, gain)
        tied = np.flatnonzero((gain == max_gain[node]) & (gain > 0))
        if not len(tied):
            return False
        feature = candidates.ravel()[candidate[tied]]
        threshold = self.edges[feature, cell[tied] % num_bins]
        selected = np.lexsort((feature, threshold, node[tied]))[
            np.diff(node[tied], append=-1) != 0
        ]
        best = tied[selected]
        frontier.feature[node[best]], frontier.number[node[best]] = (
            feature[selected],
            threshold[selected],
        )
        means = np.column_stack([left_mean[best], right_mean[best]]).ravel()
        self.levels.append(
            TreeLevel(
                frontier.tree[node[best]].repeat(2), np.full(len(means), LEAF), means
            )
        )
        return True

    def table(self) -> pa.Table:
        """Serialize the trees to an Arrow table with the ``TREE_DDL`` schema."""
        tree, feature, number = map(np.concatenate, zip(*self.levels))
        order = np.argsort(tree, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(tree))).astype(np.int32)
        features = pa.ListArray.from_arrays(offsets, feature[order].astype(np.int8))
        numbers = pa.ListArray.from_arrays(offsets, number[order])
        return self.names.append_column("features", features).append_column(
            "numbers", numbers
        )


class BootstrapSample:
    """Each tree's Poisson bootstrap sample, with the current node of every sampled example."""

    def __init__(self, examples: pa.Table, forest: ForestBuilder):
        edges = forest.edges
        self.width = edges.shape[1]
        self.values = _flatten_to_numpy(examples["values"])
        by_feature = self.values.reshape(-1, len(edges)).T
        self.bins = np.column_stack(
            list(map(np.searchsorted, edges, by_feature))
        ).ravel()
        uniform_draws = (
            _flatten_to_numpy(examples["chances"]).reshape(-1, len(forest.names)).T
        )
        self.node, row = np.nonzero(uniform_draws > POISSON_CDF[0])
        sample_counts = np.searchsorted(POISSON_CDF, uniform_draws[self.node, row])
        self.start = row * len(edges)
        self.sums = [
            sample_counts * examples[name].to_numpy()[row]
            for name in ("weight", "total")
        ]

    def descend(self, level: TreeLevel) -> None:
        """Route examples from ``level`` to the next level, dropping those that are at a leaf."""
        is_internal = (level.feature != LEAF)[self.node]
        if not is_internal.all():
            self.node, self.start = self.node[is_internal], self.start[is_internal]
            self.sums = [weights[is_internal] for weights in self.sums]
        self.node = level.descend(self.node, self.values, self.start)

    def histograms(self, candidates: np.ndarray) -> list[np.ndarray]:
        """Return the pair count and label sum for each node, candidate feature and bin."""
        cell_offsets = self.width * np.arange(candidates.size).reshape(candidates.shape)
        histograms = [np.zeros(candidates.size * self.width) for _ in self.sums]
        for offset, feature in zip(cell_offsets.T, candidates.T):
            cell = offset[self.node] + self.bins[self.start + feature[self.node]]
            for histogram, weights in zip(histograms, self.sums):
                np.add.at(histogram, cell, weights)
        return histograms


def grow_levels(
    subsets: Sequence, depth: int, examples: pa.Table, roots: pa.Table
) -> pa.Table:
    """Grow the trees of a single-shard city, whose histograms need no merging across shards."""
    forest = ForestBuilder(roots, subsets)
    sample = BootstrapSample(examples, forest)
    for level in range(depth):
        if level:
            sample.descend(forest.levels[-2])
        candidates = forest.tried()
        if not forest.split(candidates, *sample.histograms(candidates)):
            break
    return forest.table()


def count_level(subsets: Sequence, examples: pa.Table, trees: pa.Table) -> pa.Table:
    """Compute one shard's partial histograms for the last level, as ``HISTOGRAM_DDL`` rows."""
    forest = ForestBuilder(trees, subsets)
    sample = BootstrapSample(examples, forest)
    for level in forest.levels[:-1]:
        sample.descend(level)
    counts, label_sums = sample.histograms(forest.tried())
    cell = np.flatnonzero(counts)
    city = pa.repeat(trees["cityname"][0], len(cell))
    return pa.table(
        {"cityname": city, "cell": cell, "n": counts[cell], "total": label_sums[cell]}
    )


def split_level(subsets: Sequence, histograms: pa.Table, trees: pa.Table) -> pa.Table:
    """Grow the trees by one level, using the merged histograms from ``count_level``."""
    forest = ForestBuilder(trees, subsets)
    candidates = forest.tried()
    cell = histograms["cell"].to_numpy()
    num_cells = candidates.size * forest.edges.shape[1]
    counts, label_sums = (
        np.bincount(cell, histograms[name].to_numpy(), num_cells)
        for name in ("n", "total")
    )
    forest.split(candidates, counts, label_sums)
    return forest.table()


def vote(reports: pa.Table, trees: pa.Table) -> pa.Table:
    """Replace ``values`` with the summed tree predictions (``votes``) and tree count (``voters``).

    A tree with an empty bootstrap sample has only a root and does not vote. If there are no trees,
    the reports are dropped.
    """
    if not len(trees):
        reports = reports.slice(0, 0)
    values = _flatten_to_numpy(reports["values"])
    num_features = len(values) // max(len(reports), 1)
    votes = np.zeros(len(reports))
    levels = _deserialize_levels(trees.sort_by("tree"))
    roots = np.flatnonzero(~np.isnan(levels[0].number) if levels else [])
    node = roots.repeat(len(reports))
    row = np.tile(np.arange(len(reports)), len(roots))
    for level in levels:
        is_leaf = (level.feature == LEAF)[node]
        if is_leaf.any():
            np.add.at(
                votes, row[is_leaf], np.rint(level.number[node[is_leaf]] / VOTE_UNIT)
            )
            node, row = node[~is_leaf], row[~is_leaf]
        node = level.descend(node, values, row * num_features)
    scored = reports.drop_columns("values").append_column("votes", pa.array(votes))
    return scored.append_column("voters", pa.repeat(len(roots), len(reports)))


def _deserialize_levels(trees: pa.Table) -> list[TreeLevel]:
    feature = _flatten_to_numpy(trees["features"]).astype(np.int64)
    number = _flatten_to_numpy(trees["numbers"])
    tree_sizes = pc.list_value_length(trees["features"]).to_numpy()
    tree = np.arange(len(trees)).repeat(tree_sizes)
    left_child = 2 * np.cumsum(feature != LEAF) - 1 + tree
    levels = []
    nodes = np.cumsum(tree_sizes) - tree_sizes
    while len(nodes):
        levels.append(TreeLevel(tree[nodes], feature[nodes], number[nodes]))
        nodes = np.add.outer(left_child[nodes[feature[nodes] != LEAF]], [0, 1]).ravel()
    return levels


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
