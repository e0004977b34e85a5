"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.batches import lengths_to_offsets
from hazeline.llm.jaccard import tiles
from hazeline.llm.jaccard.crowds import build_prefix_filter_edges
from hazeline.llm.jaccard.forest import (
    TREE_HEIGHT,
    LABEL_BITS,
    Forest,
    build_candidate_edges,
)
from hazeline.llm.jaccard.groups import find_connected_components
from hazeline.llm.jaccard.join import JoinSettings, drop_near_duplicates, jaccard_join
from hazeline.session import changed_settings, create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    with_extra_columns,
    words,
)


def label_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts):
    shingles = {}
    for doc_id, text in enumerate(texts):
        if text is not None:
            tokens = text.lower().split()
            shingles[doc_id] = {
                tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
            }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    cluster_ids = label_components(range(len(texts)), edges)
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate exact and near duplicates, templated texts, an edit chain, a shared passage and edge cases."""
    rng = random.Random(1)
    base, passage, template, boundary_doc, long_doc = (
        words(rng, n) for n in (150, 80, 100, 104, 30_000)
    )
    edit_chain = [words(rng, 200)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    word_lists = [
        *(replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(150)),
        *(passage + words(rng, rng.randint(5, 40)) for _ in range(60)),
        *(
            template + words(rng, size)
            for size in (2, 2, 2, 16, 16, 16, 23, 23)
            for _ in range(4)
        ),
        *edit_chain,
        *(
            boundary_doc,
            boundary_doc[:84],
            boundary_doc[:83],
            long_doc,
            replace_random_words(rng, long_doc, 100),
        ),
        *(words(rng, rng.randint(1, 300)) for _ in range(100)),
    ]
    texts = [" ".join(tokens) for tokens in word_lists] + [
        "Same  old\nstory",
        "same old story",
    ] * 100
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size", [2**20, 12_000], ids=["one tile", "many tiles"])
def test_clusters_and_edge_counts_match_brute_force(spark, texts, block_size):
    docs_df = create_documents_df(
        spark, texts, "digest", "choice", "group_id", "class_id"
    )
    assert to_sorted_rows(
        jaccard_join(docs_df, JoinSettings(block_size=block_size))
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_smallest_id_and_all_columns(spark):
    rows = [(7, "a b"), (-3, "A b"), (7, "a b"), (None, "a b"), (5, None), (6, None)]
    rows += [(9, "one text"), (9, "another text")]
    docs_df = with_extra_columns(
        create_small_df(spark, rows, "doc_id BIGINT, text STRING"), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-3,),
        (5,),
        (6,),
        (9,),
        (9,),
    ]


def test_empty_input_yields_no_clusters(spark):
    assert to_sorted_rows(jaccard_join(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_shortens_prefixes_to_reach_target_recall_at_threshold(recall):
    supersets = np.random.default_rng(2).integers(2**63, size=(3000, 100))
    forest = Forest(threshold=0.8, recall=recall, trees=6, seed=0)
    paths, depths = forest.sign(
        supersets[:, :80].ravel(), lengths_to_offsets([80] * 3000)
    )
    superset_paths, _ = forest.sign(supersets.ravel(), lengths_to_offsets([100] * 3000))
    suffix_bits = LABEL_BITS * (TREE_HEIGHT - depths[:, None])
    assert (
        np.mean((paths >> suffix_bits == superset_paths >> suffix_bits).any(axis=1))
        >= recall
    )
    assert np.mean((paths == superset_paths).any(axis=1)) < recall
    assert len(set(depths)) > 1


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="can't reach"):
        Forest(threshold=0.5, recall=0.999, trees=2, seed=0)


def test_subtrees_stay_connected_across_batch_boundaries(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, [4, 4, 3, 3, 2, 2], size=(300, 1, TREE_HEIGHT))
    paths = np.sum(labels << LABEL_BITS * np.arange(TREE_HEIGHT)[::-1], axis=2)
    depths = rng.choice([2, 4, 6], 300, p=[0.02, 0.2, 0.78]).astype(np.int32)
    signatures = pa.table(
        {"doc_id": range(300), "depth": depths, "paths": paths.tolist()}
    )
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = to_sorted_rows(build_candidate_edges(spark.createDataFrame(signatures)))
    matching_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (labels[a] == labels[b])[0, : min(depths[a], depths[b])].all()
    ]
    assert label_components(range(300), edges) == label_components(
        range(300), matching_pairs
    )


def test_connected_components_are_independent_of_partitioning(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    expected = sorted(
        label_components({node for edge in edges for node in edge}, edges).items()
    )
    edges_df = create_small_df(spark, edges, "a BIGINT, b BIGINT")
    assert (
        to_sorted_rows(find_connected_components(edges_df, 1000))
        == to_sorted_rows(find_connected_components(edges_df, 25))
        == expected
    )


def test_prefix_filter_splits_group_with_shared_passage_into_true_pairs(spark):
    def get_rare_shingles(doc_id):
        start = 100 * (1 + (doc_id // 2 if doc_id < 20 else doc_id))
        return range(start, start + 20)

    rows = [
        (0, 40, doc_id, [*range(60), *get_rare_shingles(doc_id)])
        for doc_id in range(40)
    ]
    shingles_df = create_small_df(
        spark, rows, "group_id INT, group_sets INT, doc_id INT, shingles ARRAY<INT>"
    )
    edges = to_sorted_rows(build_prefix_filter_edges(shingles_df, Fraction(4, 5)))
    assert edges == [(doc_id, doc_id - doc_id % 2) for doc_id in range(20)]


def test_overlap_counts_sum_common_and_rare_shingles_across_chunks(monkeypatch):
    monkeypatch.setattr(tiles, "VALUES_PER_STEP", 500)
    rng = random.Random(5)
    shingle_sets = [
        {*rng.sample(range(30), 20), *rng.sample(range(900), 20)} for _ in range(120)
    ]
    shingle_sets[3] = set()
    values = np.array([value for shingles in shingle_sets for value in shingles])
    left = np.arange(0, 120, 2)
    right = np.arange(1, 120, 2)
    overlaps = tiles._count_overlaps(
        values, lengths_to_offsets(list(map(len, shingle_sets))), left, right
    )
    assert overlaps.tolist() == [
        [len(shingle_sets[a] & shingle_sets[b]) for b in right] for a in left
    ]
