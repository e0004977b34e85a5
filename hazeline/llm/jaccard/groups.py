"""Connected components of the graph of links between documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.components import connected_components
from hazeline.workspace import materialize


def find_connected_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Label each ``doc_id`` in materialized links ``a, b`` with its component's ``group_id``.

    The ``group_id`` is the smallest id in the component. Partitions of about ``links_per_task``
    links are first contracted in memory. This leaves only cross-partition links for the
    distributed algorithm, which needs several shuffles per iteration.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    contracted_df = links.groupBy(
        F.pmod(F.hash("a"), F.lit(num_partitions))
    ).applyInArrow(_contract_edges, "doc_id long, group_id long")
    contracted_df = materialize(contracted_df.coalesce(num_partitions), "groups")
    return (
        contracted_df
        if num_partitions == 1
        else materialize(_merge_partition_components(contracted_df), "groups")
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, find the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ids, nodes = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(ids), *nodes.reshape(2, -1))
    return pa.table({"doc_id": ids, "group_id": ids[roots]})


def _merge_partition_components(contracted_df: DataFrame) -> DataFrame:
    """Merge components from different partitions that share a document."""
    doc_nodes_df = materialize(
        contracted_df.groupBy("doc_id").agg(F.min("group_id").alias("node")), "nodes"
    )
    edges_df = contracted_df.join(doc_nodes_df, "doc_id").selectExpr(
        "group_id AS a", "node AS b"
    )
    components_df = connected_components(edges_df)
    group_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id")
    )
    labeled_df = components_df.join(materialize(group_ids_df, "names"), "component")
    return doc_nodes_df.join(labeled_df, "node").select("doc_id", "group_id")
