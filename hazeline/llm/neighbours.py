"""Exact k-nearest-neighbour search by cosine similarity, as a block matrix join with int8 pruning.

Each query block is paired with each candidate block in one cell of a grid. Within a cell, dot
products of int8-quantised vectors estimate every cosine with a guaranteed error bound. Only pairs
that could still be in a query's top k are rescored in double precision, so the result matches an
exhaustive search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.batches import Batches, map_arrow_batches
from hazeline.session import get_parallelism

TILE_QUERIES = 512
TILE_CANDIDATES = 4096
VALUES_PER_RESCORE_BATCH = 2**20
ROWS_PER_BATCH = 10_000
INT8_MAX = 127
# Dot products of int8 vectors are exact in single precision up to this dimension.
MAX_FLOAT32_DIMENSION = 2**24 // INT8_MAX**2
# Allows for single-precision rounding error in the estimates and bounds.
ROUNDING_MARGIN = 1e-5

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
RANKED_MATCH_SCHEMA = MATCH_SCHEMA.insert(1, pa.field("rank", pa.int32()))


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    values_per_block: int = 2**21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query
    never matches its own id, and ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. A block holds about ``values_per_block`` vector components, which
    bounds memory per task.

    Rows are skipped if their id or vector is null, or the vector is empty, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows that share an id
    are deduplicated, keeping the best score.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df = _filter_valid_vectors(queries_df)
    candidates_df = _filter_valid_vectors(candidates_df)
    num_query_blocks = _block_count(queries_df, values_per_block)
    num_candidate_blocks = max(
        _block_count(candidates_df, values_per_block),
        get_parallelism(queries_df.sparkSession) // num_query_blocks,
    )
    queries_df = queries_df.distinct()
    candidates_df = candidates_df.distinct()
    grid_columns = ("vec_id", "embedding", "is_query", "query_block", "candidate_block")
    query_grid_df = queries_df.select(
        "*",
        F.lit(True),
        _assign_block(num_query_blocks),
        _explode_all_blocks(num_candidate_blocks),
    )
    candidate_grid_df = candidates_df.select(
        "*",
        F.lit(False),
        _explode_all_blocks(num_query_blocks),
        _assign_block(num_candidate_blocks),
    )
    matches_df = (
        query_grid_df.toDF(*grid_columns)
        .union(candidate_grid_df.toDF(*grid_columns))
        .groupBy("query_block", "candidate_block", F.size("embedding"))
        .applyInArrow(
            lambda cell: _search_cell(cell, k), from_arrow_schema(MATCH_SCHEMA)
        )
    )
    return map_arrow_batches(
        matches_df.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _merge_top_k(batches, k),
        from_arrow_schema(RANKED_MATCH_SCHEMA),
    )


@dataclass(frozen=True)
class Tile:
    """Vectors and their int8 codes. Each unit vector is within ``errors`` of ``codes * steps``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        # Scaling by a power of two preserves cosines and keeps the squares in floating-point range.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt(np.sum(vectors * vectors, axis=1))
        unit_vectors = vectors / norms[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / INT8_MAX
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
            + ROUNDING_MARGIN
        )
        return cls(
            ids,
            vectors,
            norms,
            codes,
            steps.astype(np.float32),
            errors.astype(np.float32),
        )

    def cosine_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine, by the Cauchy-Schwarz inequality."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= MAX_FLOAT32_DIMENSION else np.float64
        )
        estimates = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        estimates *= self.steps[:, None]
        estimates *= other.steps
        errors = np.outer(1 + self.errors, 1 + other.errors) - 1
        return estimates - errors, estimates + errors

    def cosines(
        self, other: "Tile", rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the cosines of the given pairs in double precision, in bounded-size chunks."""
        dot_products = np.empty(len(rows))
        chunk_size = math.ceil(VALUES_PER_RESCORE_BATCH / self.vectors.shape[1])
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = np.sum(
                self.vectors[rows[chunk]] * other.vectors[columns[chunk]], axis=1
            )
        return dot_products / (self.norms[rows] * other.norms[columns])


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors_df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def _block_count(vectors_df: DataFrame, values_per_block: int) -> int:
    total_values = vectors_df.agg(F.sum(F.size("embedding"))).first()[0] or 1
    return math.ceil(total_values / values_per_block)


def _assign_block(num_blocks: int) -> Column:
    """Assign a block by hashing both id and vector, so that a frequent id or vector causes no skew."""
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Find the top ``k`` candidates for each query in a grid cell, using one heap per query."""
    cell = cell.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    query_offset = len(cell) - int(cell["is_query"].to_numpy().sum())
    candidate_tiles = list(_iter_tiles(cell.slice(0, query_offset), TILE_CANDIDATES))
    heaps = {}
    for query_tile in _iter_tiles(cell.slice(query_offset), TILE_QUERIES):
        tile_heaps = [
            heaps.setdefault(query_id, []) for query_id in query_tile.ids.tolist()
        ]
        for candidate_tile in candidate_tiles:
            min_scores = np.array(
                [heap[0][0] if len(heap) == k else -2.0 for heap in tile_heaps]
            )
            for row, score, vec_id in _prune_and_rescore(
                query_tile, candidate_tile, min_scores, k
            ):
                _push_top_k(tile_heaps[row], (score, -vec_id), k)
    matches = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, heap in heaps.items()
        for score, negated_id in heap
    ]
    return pa.Table.from_pylist(matches, MATCH_SCHEMA)


def _iter_tiles(rows: pa.Table, size: int) -> Iterator[Tile]:
    for start in range(0, len(rows), size):
        chunk = rows.slice(start, size)
        vectors = (
            chunk["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunk), -1)
        )
        yield Tile.quantise(chunk["vec_id"].to_numpy(), vectors)


def _prune_and_rescore(
    query_tile: Tile, candidate_tile: Tile, min_scores: np.ndarray, k: int
) -> Iterator[tuple[int, float, int]]:
    """Return (query row, exact score, candidate id) for pairs that may be in a query's top ``k``."""
    lower, upper = query_tile.cosine_bounds(candidate_tile)
    is_self_match = query_tile.ids[:, None] == candidate_tile.ids
    lower[is_self_match] = upper[is_self_match] = -np.inf
    # A duplicated id counts only once towards the top k.
    lower[:, 1:][:, candidate_tile.ids[1:] == candidate_tile.ids[:-1]] = -np.inf
    if len(candidate_tile.ids) >= k:
        min_scores = np.maximum(min_scores, np.partition(lower, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(upper >= min_scores[:, None])
    scores = query_tile.cosines(candidate_tile, rows, columns)

    # Tied vectors all pass pruning, but only the first few need to be pushed onto the heap.
    order = np.lexsort((-scores, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_indices = order[
        ranks < k + len(candidate_tile.ids) - len(np.unique(candidate_tile.ids))
    ]
    return zip(
        rows[top_indices].tolist(),
        scores[top_indices].tolist(),
        candidate_tile.ids[columns[top_indices]].tolist(),
    )


def _push_top_k(
    heap: list[tuple[float, int]], entry: tuple[float, int], k: int
) -> None:
    """Push a (score, negated id) entry, keeping the ``k`` largest with at most one per id."""
    for index, existing in enumerate(heap):
        if existing[1] == entry[1]:
            heap[index] = max(existing, entry)
            heapq.heapify(heap)
            return
    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _merge_top_k(batches: Batches, k: int) -> Batches:
    """Merge per-cell matches into each query's top ``k``, holding one heap at a time.

    The input must be sorted by query.
    """

    def iter_ranked_matches() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, matches in groupby(rows, itemgetter(0)):
            heap = []
            for _, vec_id, score in matches:
                _push_top_k(heap, (score, -vec_id), k)
            for rank, (score, negated_id) in enumerate(
                sorted(heap, reverse=True), start=1
            ):
                yield {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": -negated_id,
                    "score": score,
                }

    results = iter_ranked_matches()
    while chunk := list(islice(results, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, RANKED_MATCH_SCHEMA)
