"""Jaccard similarity self-join on word shingles, and near-duplicate removal based on it."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Batches, map_arrow_batches, to_list_array
from hazeline.llm.jaccard.crowds import compare_large_groups, build_prefix_filter_edges
from hazeline.llm.jaccard.forest import Forest, build_candidate_edges
from hazeline.llm.jaccard.groups import find_connected_components
from hazeline.llm.jaccard.shingles import compute_shingle_sets
from hazeline.llm.jaccard.storage import store
from hazeline.llm.jaccard.tiles import compare_groups, weight
from hazeline.llm.joins import broadcast_if_small, exclude_documents
from hazeline.workspace import materialize, materialize_and_clean_up


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and task size settings for the Jaccard join.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, and more similar
    pairs with higher probability. ``block_size`` is the number of shingles per block and of links
    per task; it does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0
    block_size: int = 2**20


def jaccard_join(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id`` and link count ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingles is at least the threshold.
    Every link is verified on the full sets of 64-bit shingle hashes. A class is a connected
    component of the links, identified by its smallest id.

    Texts are lowercased and tokenized on whitespace. A text shorter than one shingle becomes a
    single shingle, so empty and blank texts are duplicates of each other. A null text has no links.
    Rows without an integer id are dropped, rows that share an id are deduplicated to one
    deterministically chosen text, and other columns are ignored.
    """
    return materialize_and_clean_up(
        lambda: _assign_duplicate_classes(docs_df, settings), "classes"
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns.

    Rows without an id are kept, and rows that share an id are kept or dropped together.
    """
    return exclude_documents(
        docs_df, jaccard_join(docs_df, settings).filter("doc_id != class_id")
    )


def _assign_duplicate_classes(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    docs_df = docs_df.withColumn("choice", F.xxhash64("text"))
    signatures_df = materialize(
        _deduplicate_by_id(_compute_signatures(docs_df, settings)), "signatures"
    )
    distinct_df = store(
        _collapse_exact_duplicates(signatures_df), "distinct-sets", like=signatures_df
    )

    members_df = _build_group_members(
        build_candidate_edges(distinct_df), distinct_df, settings
    )
    sets_df = materialize(
        _shingle_candidates(docs_df, members_df, settings), "candidate-sets"
    )
    verified_df = materialize_and_clean_up(
        lambda: _verify_candidates(sets_df, distinct_df, settings), "verified"
    )

    edges_df = verified_df.selectExpr("doc_id AS a", "anchor AS b").distinct()
    classes_df = find_connected_components(
        store(edges_df, "links", like=verified_df), settings.block_size
    )
    link_counts_df = verified_df.groupBy("doc_id").agg(F.sum("links").alias("links"))
    digest_classes_df = (
        distinct_df.join(classes_df, "doc_id", "left")
        .join(link_counts_df, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(group_id, doc_id) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    return signatures_df.join(digest_classes_df, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _compute_signatures(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    forest = Forest(settings.threshold, settings.recall, settings.trees, settings.seed)

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in batches:
            shingles, offsets = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            paths, depths = forest.sign(shingles, offsets)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "choice": batch["choice"],
                    "digest": pa.array(digests, pa.binary(), mask=is_null),
                    "size": np.diff(offsets),
                    "depth": depths,
                    "paths": to_list_array(
                        paths.ravel(), np.arange(len(batch) + 1) * forest.trees
                    ),
                }
            )

    schema = "doc_id long, choice long, digest binary, size long, depth int, paths array<long>"
    return map_arrow_batches(docs_df, compute_batch_signatures, schema)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    selected_row = F.min_by(F.struct(*df.drop("doc_id", "choice").columns), "choice")
    return (
        df.groupBy("doc_id")
        .agg(selected_row.alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def _collapse_exact_duplicates(signatures_df: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest id and number of ``copies``."""
    signature_columns = (
        F.first(name).alias(name) for name in ("size", "depth", "paths")
    )
    return (
        signatures_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *signature_columns
        )
    )


def _build_group_members(
    edges_df: DataFrame, distinct_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Materialize the connected sets, each with its group's id, set count and total weight."""
    groups_df = find_connected_components(
        store(edges_df.distinct(), "links", like=distinct_df), settings.block_size
    )
    members_df = groups_df.join(
        distinct_df.select("doc_id", "copies", "size"), "doc_id"
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_sets"),
        F.sum(weight(F.col("size"))).alias("group_weight"),
    )
    members_df = members_df.drop("size").join(
        store(group_sizes_df, "group-sizes", like=groups_df), "group_id"
    )
    return store(members_df.filter("group_sets > 1"), "candidates", like=groups_df)


def _shingle_candidates(
    docs_df: DataFrame, members_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Re-read and shingle the candidates' texts, so that only their sets are ever materialized."""
    texts_df = _deduplicate_by_id(
        docs_df.join(broadcast_if_small(members_df), "doc_id")
    )

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = to_list_array(
                *compute_shingle_sets(batch["text"], settings.shingle_words)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    schema_df = texts_df.drop("text").withColumn(
        "shingles", F.lit(None).cast("array<long>")
    )
    return map_arrow_batches(texts_df, shingle_batches, schema_df.schema)


def _verify_candidates(
    sets_df: DataFrame, distinct_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare the sets within each group, after splitting large groups by prefix filtering."""
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    is_large_group = F.col("group_weight") > settings.block_size
    if not sets_df.filter(is_large_group).isEmpty():
        members_df = _build_group_members(
            build_prefix_filter_edges(sets_df.filter(is_large_group), threshold),
            distinct_df,
            settings,
        )
        regrouped_df = (
            sets_df.filter(is_large_group)
            .select("doc_id", "shingles")
            .join(members_df, "doc_id")
        )
        sets_df = sets_df.filter(~is_large_group).unionByName(
            store(regrouped_df, "regrouped-sets", like=sets_df)
        )
    verified_df = compare_groups(sets_df.filter(~is_large_group), threshold)
    if sets_df.filter(is_large_group).isEmpty():
        return verified_df
    return verified_df.union(
        compare_large_groups(
            sets_df.filter(is_large_group), threshold, settings.block_size
        )
    )
