"""Test the block matrix join against a brute-force search on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import neighbours
from hazeline.llm.neighbours import Tile, find_nearest_neighbours
from hazeline.session import create_small_df
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.made_up import with_extra_columns


def create_vectors_df(spark, rows, element_type="FLOAT"):
    df = create_small_df(spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    return with_extra_columns(df, "is_query", "score", "query_id")


def brute_force_neighbours(vectors, query_ids, k):
    vectors_f64 = vectors.astype(np.float64)
    norms = np.sqrt(np.sum(vectors_f64 * vectors_f64, axis=1))
    results = []
    for query_id in query_ids:
        scores = np.sum(vectors_f64 * vectors_f64[query_id], axis=1) / (
            norms * norms[query_id]
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


@pytest.fixture(scope="module")
def vectors():
    """Generate vectors where a third are duplicates and a tenth differ by less than int8 precision."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 24)) * rng.uniform(0.001, 1000, (900, 1))
    vectors[::3] = vectors[0]
    vectors[1::10] = vectors[1] * (1 + rng.normal(0, 1e-3, (90, 24)))
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "block_values", [2**21, 2000], ids=["few blocks", "many blocks"]
)
def test_nearest_neighbours_match_brute_force(spark, vectors, block_values):
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, block_values
    )
    assert_same_rows(
        to_sorted_rows(neighbours_df),
        brute_force_neighbours(vectors, range(0, 900, 7), 5),
    )


def test_heaps_retain_top_k_across_tiles(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 64)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 4)
    ids = [*range(900), *range(10)]
    cell = {
        "vec_id": ids,
        "embedding": vectors[ids].tolist(),
        "is_query": np.arange(910) >= 900,
    }
    actual = neighbours._search_cell(pa.table(cell), 3).to_pylist()
    expected = [
        (query_id, *neighbour)
        for query_id, _rank, *neighbour in brute_force_neighbours(vectors, range(10), 3)
    ]
    assert_same_rows([tuple(row.values()) for row in actual], expected)


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(2).standard_t(3, size=(200, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = Tile.quantise(np.arange(200), vectors)
    lower, upper = tile.cosine_bounds(tile)
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert tile.codes.dtype == np.int8 and np.median(upper - lower) < 0.15


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1e300, 0.0]),
        *[(1, [2.0, 0.0])] * 6,
        (1, [0.0, 1.0]),
        (2, [-1e-300, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)], "DOUBLE"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df, 5
    )
    assert to_sorted_rows(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_yields_no_neighbours(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert to_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df, 5)) == []
