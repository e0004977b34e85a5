"""Per-city random forests, trained level by level from histograms.

Follows PLANET (Panda et al., 2009). Each city is split into shards of bounded size (the ``piece``
column), and a task builds a shard's histogram by tree, node, feature and bin. Each level is one
aggregation of those histograms, so the job count is independent of the number of cities and large
cities are spread across tasks. A single-shard city's histograms are already complete, so it needs
no shuffle between levels.

Sampling is hash-based and sums are integer-valued. A city's forest therefore depends only on its
own examples, not on sharding, partitioning or other cities.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.models.forest import ForestSettings
from hazeline.operators.ranks import with_cumulative_counts
from hazeline.operators.skew import get_min_bucket_rows
from hazeline.schema import FEATURES
from hazeline.tasks.trees import (
    HISTOGRAM_DDL,
    LEAF,
    TREE_DDL,
    VOTE_UNIT,
    count_level,
    grow_levels,
    split_level,
    vote,
)
from hazeline.workspace import materialize, create_scratch_folder, write_table

CITY_COLUMN = "cityname"
PIECE_KEYS = (CITY_COLUMN, "piece")

FEATURE_SUBSETS = [
    list(subset) for subset in combinations(range(len(FEATURES)), len(FEATURES) // 3)
]
# Every tree in a city processes each of its rows, so input size in bytes understates the work.
ROWS_PER_TASK = 100_000


def train_city_forests(examples: DataFrame, settings: ForestSettings) -> DataFrame:
    """Train one forest per city and return a materialized table with schema ``TREE_DDL``.

    Expects materialized weighted examples. Each tree is trained on a bootstrap sample of the
    reports and considers a third of the features per node.
    """
    total = F.rint(F.col("label") * F.col("weight")).alias("total")
    df = examples.select(
        "obs_id", CITY_COLUMN, *FEATURES, F.col("weight").cast("double"), total
    )
    with create_scratch_folder(examples.sparkSession, "forests") as scratch:
        cities = _compute_city_sizes(examples).join(
            _compute_bin_edges(examples, settings.bins), CITY_COLUMN
        )
        cities = write_table(cities, f"{scratch.path}/cities")
        small_cities = cities.filter("pieces = 1")
        large_cities = cities.filter("pieces > 1")
        df = _with_piece_counts(df, cities)
        sharded_df, roots = _meet(
            df.filter("pieces = 1"),
            _init_trees(small_cities, settings),
            _estimate_num_partitions(small_cities),
        )
        grow_fn = partial(grow_levels, FEATURE_SUBSETS, settings.depth)
        inputs = _with_bootstrap_draws(sharded_df, settings), _with_feature_subsets(
            roots, settings
        )
        forests = _apply_cogrouped(grow_fn, *inputs, PIECE_KEYS, TREE_DDL)
        if not large_cities.isEmpty():
            df = write_table(df.filter("pieces > 1"), f"{scratch.path}/examples")
            forests = forests.unionByName(
                _train_distributed(df, large_cities, settings, scratch.path)
            )
        return materialize(forests, "forests")


def predict_by_city(
    reports: DataFrame, trees: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return ``obs_id, cityname, ts, prediction`` for each report whose city has a forest."""
    cities = materialize(_compute_city_sizes(reports), "cities")
    df = _with_piece_counts(
        reports.select("obs_id", CITY_COLUMN, "ts", *FEATURES), cities
    )
    selected_trees = _with_piece_counts(
        trees.filter(F.col("tree") < settings.trees), cities
    )
    sharded_df, replicated_trees = _meet(
        df, selected_trees, _estimate_num_partitions(cities)
    )
    sharded_df = sharded_df.select("obs_id", *PIECE_KEYS, "ts", _feature_array())
    output_template = sharded_df.selectExpr(
        "* EXCEPT (values)", "0D AS votes", "0L AS voters"
    )
    return (
        _apply_cogrouped(
            vote,
            sharded_df,
            replicated_trees,
            PIECE_KEYS,
            output_template.schema.toNullable().toDDL(),
        )
        .groupBy("obs_id", CITY_COLUMN, "ts")
        .agg(
            (F.try_divide(F.sum("votes"), F.sum("voters")) * VOTE_UNIT).alias(
                "prediction"
            )
        )
    )


def _train_distributed(
    df: DataFrame, cities: DataFrame, settings: ForestSettings, scratch_path: str
) -> DataFrame:
    """Train multi-shard cities by merging shard histograms and splitting nodes at each level."""
    count_fn, split_fn = (
        partial(func, FEATURE_SUBSETS) for func in (count_level, split_level)
    )
    trees = _init_trees(cities, settings)
    num_partitions = _estimate_num_partitions(cities)
    for level in range(settings.depth):
        sharded_df, replicated_trees = _meet(df, trees, num_partitions)
        inputs = _with_bootstrap_draws(sharded_df, settings), _with_feature_subsets(
            replicated_trees, settings
        )
        histograms = (
            _apply_cogrouped(count_fn, *inputs, PIECE_KEYS, HISTOGRAM_DDL)
            .groupBy(CITY_COLUMN, "cell")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )
        updated_trees = _apply_cogrouped(
            split_fn,
            histograms,
            _with_feature_subsets(trees, settings),
            [CITY_COLUMN],
            TREE_DDL,
        )
        trees = write_table(
            updated_trees.join(cities, CITY_COLUMN), f"{scratch_path}/level-{level}"
        )
    return trees.select(CITY_COLUMN, "tree", "features", "numbers")


def _compute_city_sizes(df: DataFrame) -> DataFrame:
    """Return each city's row count (``n_rows``) and shard count (``pieces``)."""
    num_shards = F.ceil(F.count("*") / get_min_bucket_rows(df.sparkSession)).cast("int")
    return df.groupBy(CITY_COLUMN).agg(
        F.count("*").alias("n_rows"), num_shards.alias("pieces")
    )


def _compute_bin_edges(examples: DataFrame, num_bins: int) -> DataFrame:
    """Return the ascending upper ``edges`` of roughly equal-frequency bins per city and feature."""
    histogram = (
        examples.select(
            CITY_COLUMN,
            "weight",
            F.posexplode(F.array(*FEATURES)).alias("feature", "value"),
        )
        .groupBy(CITY_COLUMN, "feature", "value")
        .agg(F.sum("weight").alias("n"))
    )
    edge_lists = [
        F.sort_array(F.collect_list(F.when(F.col("feature") == feature, F.col("edge"))))
        for feature in range(len(FEATURES))
    ]
    return (
        with_cumulative_counts(histogram, [CITY_COLUMN, "feature"])
        .groupBy(
            CITY_COLUMN,
            "feature",
            F.expr(f"floor({num_bins} * (reached - n / 2) / n_all)"),
        )
        .agg(F.max("value").alias("edge"))
        .groupBy(CITY_COLUMN)
        .agg(F.array(*edge_lists).alias("edges"))
    )


def _init_trees(cities: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return one row per city and tree, initialised as a single leaf with a NaN mean."""
    return cities.select(
        "*",
        F.explode(F.lit(list(range(settings.trees)))).alias("tree"),
        F.lit([LEAF]).cast("array<tinyint>").alias("features"),
        F.lit([math.nan]).alias("numbers"),
    )


def _with_piece_counts(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city's shard count as ``pieces``. Only the few multi-shard cities are broadcast."""
    large_cities = F.broadcast(
        cities.filter("pieces > 1").select(CITY_COLUMN, "pieces")
    )
    return (
        df.filter(F.col(CITY_COLUMN).isNotNull())
        .join(large_cities, CITY_COLUMN, "left")
        .fillna({"pieces": 1})
    )


def _estimate_num_partitions(cities: DataFrame) -> int:
    """Return twice the estimated task count, since hash partitioning spreads shards unevenly."""
    n_rows, num_shards = cities.agg(F.sum("n_rows"), F.sum("pieces")).first()
    cores = cities.sparkSession.sparkContext.defaultParallelism
    return (
        2 * min(num_shards, max(cores, math.ceil(n_rows / ROWS_PER_TASK)))
        if num_shards
        else 1
    )


def _meet(df: DataFrame, trees: DataFrame, num_partitions: int) -> list[DataFrame]:
    """Co-partition each shard with a replica of its city's trees.

    Both sides are sorted here while the rows are still narrow, before random draws are added.
    """
    sharded_df = df.withColumn("piece", F.pmod(F.hash("obs_id"), "pieces"))
    replicated_trees = trees.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    sides = (
        side.repartition(num_partitions, *PIECE_KEYS)
        for side in (sharded_df, replicated_trees)
    )
    return [side.sortWithinPartitions(*PIECE_KEYS) for side in sides]


def _feature_array() -> Column:
    return F.array(*FEATURES).cast("array<double>").alias("values")


def _with_bootstrap_draws(examples: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add a uniform draw in [0, 1] per example and tree, which determines its bootstrap count."""
    uniform_draws = [
        F.xxhash64(F.lit(settings.seed), "obs_id", F.lit(tree)) / 2.0**64 + 0.5
        for tree in range(settings.trees)
    ]
    return examples.select(
        *PIECE_KEYS,
        _feature_array(),
        "weight",
        "total",
        F.array(*uniform_draws).alias("chances"),
    )


def _with_feature_subsets(trees: DataFrame, settings: ForestSettings) -> DataFrame:
    """Sample an index into ``FEATURE_SUBSETS`` for every node that a tree could split."""

    def sample_subset(node: Column) -> Column:
        return F.pmod(
            F.hash(F.lit(settings.seed), CITY_COLUMN, "tree", node),
            F.lit(len(FEATURE_SUBSETS)),
        )

    max_nodes = F.least(F.lit(2**settings.depth), 2 * F.col("n_rows")).cast("int")
    return trees.withColumn(
        "subsets", F.transform(F.sequence(F.lit(0), max_nodes - 1), sample_subset)
    )


def _apply_cogrouped(
    func: Callable, df: DataFrame, trees: DataFrame, keys: Sequence[str], schema: str
) -> DataFrame:
    """Cogroup ``df`` and ``trees`` by ``keys`` and apply ``func`` to each group."""
    # Both sides may derive from the same table, so alias the columns to avoid cogroup ambiguity.
    aliased_trees = trees.select(*[F.col(name).alias(name) for name in trees.columns])
    groups = df.groupBy(*keys).cogroup(aliased_trees.groupBy(*keys))
    return groups.applyInArrow(
        lambda group_rows, group_trees: func(group_rows, group_trees), schema
    )
