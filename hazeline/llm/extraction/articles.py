"""Train and apply a decision tree that classifies text blocks as article content or boilerplate."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    Batches,
    map_arrow_batches,
    lengths_to_offsets,
    to_list_array,
)
from hazeline.llm.extraction.blocks import FEATURES, extract_text_blocks
from hazeline.workspace import materialize

BLOCKS_TYPE = "array<struct<text:string,features:array<double>>>"


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a boolean leaf (keep the block)."""

    feature: str
    limit: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_block_tree(labelled_pages: DataFrame, max_depth: int = 10) -> Tree:
    """Fit a decision tree on pages with ``html`` and a ground-truth ``article``, one block per line.

    Raises ``ValueError`` if the pages contain no text.
    """
    pages = _with_blocks(labelled_pages.select("html", "article").dropna())
    blocks = pages.select(
        F.split("article", "\n").alias("lines"), F.inline_outer("html")
    )
    label = F.array_contains("lines", F.col("text")).cast("double").alias("label")
    training_data = materialize(
        blocks.dropna().select("features", label).coalesce(1), "labelled-blocks"
    )
    if training_data.isEmpty():
        raise ValueError("the labelled pages hold no text")
    classifier = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=5,
        seed=0,
    )
    model = classifier.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    return _parse_tree_debug_string(iter(model.toDebugString.splitlines()[1:]))


def extract_articles(pages: DataFrame, tree: Tree) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the blocks classified as article content.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty or all-boilerplate pages yield an empty string.
    All rows and other columns are preserved, except that an existing ``text`` column is replaced.
    Does not shuffle.
    """
    article_blocks = F.filter(
        "html", lambda block: _tree_to_column(tree, block["features"])
    )
    parsed_pages = _with_blocks(pages.drop("text"))
    return parsed_pages.withColumn(
        "text", F.array_join(article_blocks["text"], "\n")
    ).drop("html")


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Replace the contents of the ``html`` column with an array of parsed text blocks."""

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            parsed_pages = [
                extract_text_blocks(html or "") for html in batch["html"].to_pylist()
            ]
            texts = pa.array(
                [text for page in parsed_pages for text, _ in page], pa.string()
            )
            feature_matrix = np.array(
                [features for page in parsed_pages for _, features in page], float
            )
            features = to_list_array(
                feature_matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            )
            blocks = pa.StructArray.from_arrays([texts, features], ["text", "features"])
            blocks_column = to_list_array(
                blocks, lengths_to_offsets(list(map(len, parsed_pages)))
            )
            yield batch.set_column(
                batch.schema.get_field_index("html"), "html", blocks_column
            )

    return map_arrow_batches(
        pages,
        parse_batches,
        pages.withColumn("html", F.lit(None).cast(BLOCKS_TYPE)).schema,
    )


def _parse_tree_debug_string(lines: Iterator[str]) -> Tree:
    """Parse a tree from ``toDebugString`` output, the only view of the nodes that MLlib exposes."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return line.endswith("1.0")
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_child = _parse_tree_debug_string(lines)
    next(lines)
    return Split(
        FEATURES[int(feature_idx)],
        float(threshold),
        left_child,
        _parse_tree_debug_string(lines),
    )


def _tree_to_column(tree: Tree, features: Column) -> Column:
    """Compile the tree to a column expression, so blocks are classified without exploding rows."""
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = features[FEATURES.index(tree.feature)] <= tree.limit
    return F.when(condition, _tree_to_column(tree.at_most, features)).otherwise(
        _tree_to_column(tree.above, features)
    )
