"""Tests for the external shuffle: no row loss, balanced shards and a uniform, reproducible order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazeline.llm.sharding import fisher_yates, write_shuffled_shards
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, with_extra_columns


@pytest.fixture
def docs(spark):
    """Return synthetic documents: a third share one text, and some are duplicates or have null IDs."""
    texts = [
        f"text {index}" if index % 3 else "copy" for index in range(990)
    ] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, "first") for doc_id, text in enumerate(texts)]
    rows += [(1, "text 1", "first"), (1, "text 1", "other"), (None, None, None)] * 2
    df = create_small_df(spark, rows, "doc_id BIGINT, text STRING, record STRING")
    return with_extra_columns(df, "bucket", "draw", "shard")


def test_every_row_gets_one_slot_in_balanced_shuffled_shards(docs, tmp_path):
    sharded_df = write_shuffled_shards(
        docs, str(tmp_path / "out"), shards=7, bucket_bytes=4000
    )
    assert to_sorted_rows(sharded_df.drop("shard", "slot")) == to_sorted_rows(
        docs.drop("shard")
    )
    rows = sharded_df.toPandas().sort_values(["shard", "slot"])
    assert rows.groupby("shard").size().tolist() == [144] + [143] * 6
    assert (rows.slot == rows.groupby("shard").cumcount()).all()
    assert abs(rows.doc_id.corr(rows.shard * 144 + rows.slot)) < 0.1
    assert (rows.text == "copy").groupby(rows.shard).mean().between(0.2, 0.47).all()
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


def test_order_depends_on_seed_not_partitioning(docs, tmp_path):
    def shuffle_and_collect(dir_name, df, seed):
        return to_sorted_rows(
            write_shuffled_shards(df, str(tmp_path / dir_name), 3, seed)
        )

    baseline = shuffle_and_collect("first", docs, 1)
    assert (
        baseline
        == shuffle_and_collect("again", docs.repartition(5), 1)
        != shuffle_and_collect("other", docs, 2)
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark, tiny_pieces, tmp_path):
    docs = spark.range(900).selectExpr(
        "if(id < 300, 0, id) AS doc_id", "'same' AS text"
    )
    rows = write_shuffled_shards(docs, str(tmp_path / "out"), 9).toPandas()
    assert (rows.doc_id == 0).groupby(rows.shard).sum().between(18, 50).all()
    assert (len(rows), (rows.doc_id == 0).sum()) == (900, 300)


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = write_shuffled_shards(
        create_documents_df(spark, ["a"] * count), str(tmp_path / "out"), 40
    )
    assert to_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(count)
    ]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(counts) == 24 and all(400 < count < 600 for count in counts.values())
