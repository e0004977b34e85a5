"""Exact comparison of candidate groups that are too large for a single tile.

Large groups come from a widely quoted passage or from a shared template. Prefix filtering splits
the first kind. For the second, each set is reduced to its symmetric difference from the group's
majority shingles. Most reduced sets are then either identical or small enough to be linked without
pairwise comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.jaccard.storage import store
from hazeline.llm.jaccard.tiles import (
    SET_COLUMNS,
    compare_tiles,
    gain_per_shared_shingle,
    compute_slack,
    weight,
)
from hazeline.workspace import materialize

# Deduplication key: reduced sets with the same key have the same links to all other sets.
REDUCED_SET_KEY = ["group_id", "slack", "shingles"]


def build_prefix_filter_edges(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build edges ``a, b`` that keep all similar sets in a group connected, but few others.

    Similar sets must share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, 2006). A
    set's prefix is its rarest shingles: as many as a similar set may lack, plus one. Each set gets
    an edge to the smallest ``doc_id`` containing each of its prefix shingles.
    """
    shared_shingles_df = store(
        _compute_shingle_frequencies(sets_df).filter("holders > 1"),
        "shared-shingles",
        like=sets_df,
    )
    p, q = threshold.as_integer_ratio()
    # The prefix starts with the shingles unique to the set, which produce no edges.
    prefix_length = F.expr(
        f"int(greatest(size(by_rarity) - (size * {p}L + {q - 1}) div {q} + 1, 0))"
    )
    anchors = F.array_distinct(F.slice("by_rarity.first_holder", 1, prefix_length))
    frequency_key = F.struct("holders", "shingle", "first_holder")
    return (
        sets_df.selectExpr(
            "group_id", "doc_id", "size(shingles) AS size", "explode(shingles) shingle"
        )
        .join(shared_shingles_df, ["group_id", "shingle"])
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(frequency_key)).alias("by_rarity"))
        .select(F.col("doc_id").alias("a"), F.explode(anchors).alias("b"))
    )


def compare_large_groups(
    sets_df: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Compare materialized sets in groups of any size, with the same output as ``compare_tiles``."""
    reduced_df = store(
        _reduce_to_differences(sets_df, threshold), "reduced-sets", like=sets_df
    )
    deduplicated_df = reduced_df.groupBy(*REDUCED_SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
    )
    deduplicated_df = store(deduplicated_df, "twins", like=reduced_df)
    cross_key_links_df = materialize(
        _compare_reduced(deduplicated_df, threshold, block_size), "twin-links"
    )

    cross_key_counts_df = cross_key_links_df.groupBy("doc_id").agg(
        F.sum("links").alias("outside")
    )
    representatives_df = deduplicated_df.join(
        cross_key_counts_df, "doc_id", "left"
    ).selectExpr(
        *REDUCED_SET_KEY,
        "doc_id AS anchor",
        "copies AS all_copies",
        "coalesce(outside, 0) AS outside",
    )
    are_linked = (
        2 * F.col("slack")
        + F.size("shingles").cast("long") * gain_per_shared_shingle(threshold)
        >= 0
    )
    same_key_count = F.when(
        are_linked, F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    members_df = reduced_df.join(representatives_df, REDUCED_SET_KEY).select(
        "doc_id", "anchor", (F.col("outside") + same_key_count).alias("links")
    )
    return members_df.filter("links > 0").union(
        cross_key_links_df.withColumn("links", F.lit(0))
    )


def _compute_shingle_frequencies(sets_df: DataFrame) -> DataFrame:
    return (
        sets_df.select(
            "group_id", "group_sets", "doc_id", F.explode("shingles").alias("shingle")
        )
        .groupBy("group_id", "group_sets", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_holder"))
    )


def _reduce_to_differences(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Reduce each set to its symmetric difference from the majority, minus its unique shingles."""
    # The collected lists are bounded: a list of unique shingles is a subset of one set, and a
    # majority list is at most twice the mean set size.
    shingle_lists_df = store(
        _compute_shingle_frequencies(sets_df)
        .filter("holders = 1 OR 2 * holders > group_sets")
        .groupBy("group_id", F.expr("if(holders = 1, first_holder, NULL) AS doc_id"))
        .agg(F.collect_list("shingle").alias("held")),
        "shingle-lists",
        like=sets_df,
    )
    unique_df = shingle_lists_df.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "held AS private"
    )
    majority_df = shingle_lists_df.filter("doc_id IS NULL").selectExpr(
        "group_id", "held AS majority"
    )
    empty_array = F.array().cast("array<long>")
    unique_shingles = F.coalesce("private", empty_array)
    majority_shingles = F.coalesce("majority", empty_array)
    differences = F.concat(
        F.array_except("shingles", majority_shingles),
        F.array_except(majority_shingles, "shingles"),
    )
    return (
        sets_df.join(unique_df, "doc_id", "left")
        .join(majority_df, "group_id", "left")
        .withColumn("differences", differences)
        .withColumn(
            "slack", compute_slack(F.size("shingles"), F.size("differences"), threshold)
        )
        .withColumn(
            "shingles", F.sort_array(F.array_except("differences", unique_shingles))
        )
        .select(*SET_COLUMNS)
    )


def _compare_reduced(
    sets_df: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Compare reduced sets, building tiles only for pairs with an outer (negative slack) set.

    Inner sets have non-negative slack, so they are always linked to each other.
    """
    is_inner = F.col("slack") >= 0

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, weight(F.size("shingles"))).otherwise(0))
        return F.ceil(total_weight / block_size).cast("int")

    group_stats_df = sets_df.groupBy("group_id").agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
        F.sum(F.when(is_inner, F.col("copies"))).alias("inner_copies"),
        F.min(F.when(is_inner, F.col("doc_id"))).alias("inner_anchor"),
    )
    sets_df = sets_df.join(store(group_stats_df, "blocks", like=sets_df), "group_id")
    inner_links_df = sets_df.filter(is_inner).selectExpr(
        "doc_id", "inner_anchor", "inner_copies - copies"
    )

    outer_blocks = F.col("outer_blocks")
    doc_hash = F.hash("doc_id")
    block = F.when(is_inner, outer_blocks + F.pmod(doc_hash, "inner_blocks"))
    num_paired_blocks = outer_blocks + F.when(is_inner, 0).otherwise(
        F.col("inner_blocks")
    )
    tiles_df = (
        sets_df.filter(num_paired_blocks > 0)
        .withColumn("block", block.otherwise(F.pmod(doc_hash, outer_blocks)))
        .select(
            *SET_COLUMNS,
            "block",
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other"),
        )
        .selectExpr(
            "*",
            "least(block, other) first_block",
            "greatest(block, other) second_block",
        )
    )
    return compare_tiles(tiles_df, threshold).union(inner_links_df)
