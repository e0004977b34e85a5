"""Exact distance joins, implemented as equi-joins on the cells of a 3D grid around the sphere.

Origins store their point on the sphere in the ``here`` column, and targets in ``there``.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    AXES,
    chord,
    distance_km,
    is_within,
    length,
    rounded_km,
)
from hazeline.operators.skew import (
    BUCKETS_PER_TASK,
    SALT_COLUMN,
    find_skewed_keys,
    with_salt,
)
from hazeline.session import get_parallelism
from hazeline.workspace import materialize

CELL_TYPE = "struct<x: bigint, y: bigint, z: bigint>"

# Pad the search radius by 1 cm so that ties on the boundary are not missed.
CHORD_TOLERANCE = chord(1e-5)

# Each target is compared with many origins, so the skew threshold for cells is this factor lower.
TARGET_COST = 100

# Cell size per grid level of the nearest-neighbour search, from the eight octants down to 20 cm.
GRID_CELL_SIZES = (2.0, *(0.5 / 4**level for level in range(13)))
MAX_LEAF_TARGETS = 64


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell that contains a point."""
    return F.struct(*[F.floor(point[axis] / cell_size) for axis in AXES]).cast(
        CELL_TYPE
    )


def join_cells_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    cell_size: float,
    radius_km: float,
    cell_col: str,
) -> DataFrame:
    """Join each origin with every cell (``cell_col``) that may have a target in ``radius_km``."""
    bounding_boxes = targets.groupBy(
        grid_cell(F.col("there"), cell_size).alias(cell_col)
    ).agg(*_bounding_box_aggs())
    return (
        _explode_cells_within_radius(origins, cell_size, radius_km, cell_col)
        .join(bounding_boxes, cell_col)
        .filter(
            _distance_to_box(*_bounding_box_corners())
            <= chord(radius_km) + CHORD_TOLERANCE
        )
        .select(*origins.columns, cell_col)
    )


def join_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join each origin with every target at most ``radius_km`` away, adding ``distance_km``.

    The join's cost is the product of its inputs, which Spark can't infer from their size in bytes,
    so the partitioning is set explicitly. Aggregate the result rather than shuffling it.
    """
    cell_size = (chord(radius_km) + CHORD_TOLERANCE) / 2
    target_cells = targets.withColumn("_cell", grid_cell(F.col("there"), cell_size))
    origin_cells = _explode_cells_within_radius(origins, cell_size, radius_km, "_cell")
    skewed_keys = find_skewed_keys(target_cells, ["_cell"], TARGET_COST)
    num_partitions = BUCKETS_PER_TASK * get_parallelism(origins.sparkSession)
    salted_targets, replicated_origins = (
        df.repartition(num_partitions, "_cell", SALT_COLUMN)
        for df in with_salt(target_cells, origin_cells, skewed_keys, "there")
    )
    return (
        replicated_origins.join(
            salted_targets.hint("shuffle_hash"), ["_cell", SALT_COLUMN]
        )
        .drop("_cell", SALT_COLUMN)
        .filter(is_within(F.col("here"), F.col("there"), radius_km))
        .withColumn("distance_km", distance_km(F.col("here"), F.col("there")))
    )


def join_nearest(
    origins: DataFrame, targets: DataFrame, k: int, origin_id: str, target_id: str
) -> DataFrame:
    """Join each origin with its ``k`` nearest targets, with no distance limit.

    Adds ``distance_km`` and ``rank_no``; ties go to the lower ``target_id``. The search descends
    a hierarchical grid, pruning cells that cannot contain one of the ``k`` nearest. Each origin is
    compared with a few dozen cells per level, and finally with the targets of a few leaf cells.
    """
    rank_at_point = F.row_number().over(Window.partitionBy("there").orderBy(target_id))
    targets = (
        targets.withColumn("_nth", rank_at_point)
        .filter(F.col("_nth") <= k)
        .drop("_nth")
    )
    grid_index = materialize(_build_grid_index(targets), "cells")
    max_dense_level = (
        grid_index.filter(F.col("n") > MAX_LEAF_TARGETS).agg(F.max("level")).first()[0]
        or 0
    )
    leaf_level = min(max_dense_level + 1, len(GRID_CELL_SIZES) - 1)

    octants_sql = ", ".join(
        f"struct({x}L AS x, {y}L AS y, {z}L AS z)"
        for x, y, z in product((-1, 0), repeat=3)
    )
    frontier = origins.withColumn("cell", F.expr(f"explode(array({octants_sql}))"))
    for level in range(1, leaf_level + 1):
        child_cells = grid_index.filter(F.col("level") == level)
        candidates = frontier.withColumnRenamed("cell", "parent").join(
            child_cells, "parent"
        )
        frontier = _prune_cells(candidates, k, origin_id).select(
            *origins.columns, "cell"
        )

    leaf_targets = targets.withColumn(
        "cell", grid_cell(F.col("there"), GRID_CELL_SIZES[leaf_level])
    )
    distance_window = Window.partitionBy(origin_id).orderBy(
        rounded_km(F.col("distance_km")), target_id
    )
    return (
        frontier.join(leaf_targets, "cell")
        .drop("cell")
        .withColumn("distance_km", distance_km(F.col("here"), F.col("there")))
        .withColumn("rank_no", F.row_number().over(distance_window))
        .filter(F.col("rank_no") <= k)
    )


def _explode_cells_within_radius(
    origins: DataFrame, cell_size: float, radius_km: float, cell_col: str
) -> DataFrame:
    """Explode each origin into one row per cell (``cell_col``) within ``radius_km`` of it."""
    origin_point = F.col("here")
    chord_radius = chord(radius_km) + CHORD_TOLERANCE
    df = origins
    for axis in AXES:
        first = F.floor((origin_point[axis] - chord_radius) / cell_size)
        last = F.floor((origin_point[axis] + chord_radius) / cell_size)
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    box_min = {axis: F.col(f"_{axis}") * cell_size for axis in AXES}
    box_max = {axis: box_min[axis] + cell_size for axis in AXES}
    cell = F.struct(*[f"_{axis}" for axis in AXES]).cast(CELL_TYPE)
    return df.filter(_distance_to_box(box_min, box_max) <= chord_radius).select(
        *origins.columns, cell.alias(cell_col)
    )


def _build_grid_index(targets: DataFrame) -> DataFrame:
    """Return the parent, target count and bounding box of each occupied cell per grid level."""
    target_point = F.col("there")
    grid_levels = F.posexplode(F.lit(list(GRID_CELL_SIZES))).alias("level", "side")
    parent_cell_size = F.get(F.lit(list(GRID_CELL_SIZES)), F.col("level") - 1)
    return (
        targets.select("there", grid_levels)
        .filter(F.col("level") > 0)
        .groupBy(
            "level",
            grid_cell(target_point, parent_cell_size).alias("parent"),
            grid_cell(target_point, F.col("side")).alias("cell"),
        )
        .agg(F.count("*").alias("n"), *_bounding_box_aggs())
    )


def _prune_cells(candidates: DataFrame, k: int, origin_id: str) -> DataFrame:
    """Drop the cells that lie entirely outside a radius known to contain ``k`` targets."""
    origin_point = F.col("here")
    box_min, box_max = _bounding_box_corners()
    max_distance = length(
        *[
            F.greatest(
                origin_point[axis] - box_min[axis], box_max[axis] - origin_point[axis]
            )
            for axis in AXES
        ]
    )
    origin_window = Window.partitionBy(origin_id)
    has_k_targets = F.sum("n").over(origin_window.orderBy("_far")) >= k
    return (
        candidates.withColumn("_far", max_distance)
        .withColumn(
            "_radius", F.when(has_k_targets, F.col("_far")).otherwise(float("inf"))
        )
        .withColumn("_radius", F.min("_radius").over(origin_window))
        .filter(
            _distance_to_box(box_min, box_max) <= F.col("_radius") + CHORD_TOLERANCE
        )
    )


def _bounding_box_aggs() -> list[Column]:
    bounds = product(("min", "max"), AXES)
    return [
        F.expr(f"{bound}(there.{axis}) AS {bound}_{axis}") for bound, axis in bounds
    ]


def _bounding_box_corners() -> list[dict[str, Column]]:
    return [
        {axis: F.col(f"{bound}_{axis}") for axis in AXES} for bound in ("min", "max")
    ]


def _distance_to_box(box_min: dict[str, Column], box_max: dict[str, Column]) -> Column:
    """Return the Euclidean distance from ``here`` to a bounding box, or 0 if inside it."""
    origin_point = F.col("here")
    return length(
        *[
            F.greatest(
                box_min[axis] - origin_point[axis],
                origin_point[axis] - box_max[axis],
                F.lit(0.0),
            )
            for axis in AXES
        ]
    )
