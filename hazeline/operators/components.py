"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.sources.folders import ScratchFolder
from hazeline.workspace import materialize, create_scratch_folder, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the one
    with the lowest hash among itself and its neighbours. This shrinks the graph by a constant
    fraction, so even a long chain needs only a logarithmic number of iterations, each on less data
    than the last.
    """
    with create_scratch_folder(edges.sparkSession, "contraction") as scratch:
        *earlier_mappings, labels = _contract_graph(edges, scratch)
        for mapping in reversed(earlier_mappings):
            final_labels = labels.toDF("leader", "final_leader")
            labels = mapping.join(final_labels, "leader", "left").select(
                "node", F.coalesce("final_leader", "leader").alias("leader")
            )
        return materialize(labels.toDF("node", "component"), "components")


def _contract_graph(edges: DataFrame, scratch: ScratchFolder) -> list[DataFrame]:
    """Contract the graph and return each iteration's materialized node-to-representative mapping.

    An iteration's edges are deleted once those of the next iteration have been written.
    """
    mappings = []
    while True:
        iteration = len(mappings)
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        edges = write_table(
            symmetric_edges.distinct(), f"{scratch.path}/links-{iteration}"
        )
        if mappings:
            scratch.remove(f"links-{iteration - 1}")
            if edges.isEmpty():
                return mappings
        mapping = write_table(
            _choose_representatives(edges, iteration),
            f"{scratch.path}/leaders-{iteration}",
        )
        mappings.append(mapping)
        edges = (
            edges.filter("a < b")
            .join(mapping.toDF("a", "leader_a"), "a")
            .join(mapping.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
            .filter("a != b")
        )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS leader")
    sort_key = F.struct(F.xxhash64(F.lit(seed), "leader"), "leader")
    return candidates.groupBy("node").agg(F.min(sort_key)["leader"].alias("leader"))
