"""Tests for the helpers shared by the corpus operators."""

from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hazeline.llm import batches, joins
from hazeline.llm.arrays import prefix_scan
from hazeline.llm.bloom import BloomFilter
from hazeline.llm.words import WordCache, split_words


def test_limits_batch_size_without_splitting_rows(monkeypatch):
    monkeypatch.setattr(batches, "MAX_BATCH_BYTES", 100)
    texts = ["a" * 30] * 20 + ["b" * 1000]
    output_batches = list(batches.limit_batch_size([pa.record_batch({"text": texts})]))
    assert [
        text for batch in output_batches for text in batch["text"].to_pylist()
    ] == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in output_batches)


def test_split_words_lowercases_and_optionally_strips_punctuation():
    words = split_words(pa.array([" Él, dit:\N{EM SPACE}-- OUI! ", None, "x"]), False)
    assert words.distinct.take(words.codes).to_pylist() == ["él", "dit", "oui", "x"]
    assert words.offsets.tolist() == [0, 3, 3, 4]


def test_word_cache_resets_when_full_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_BYTES", 300)
    cache_misses = []
    cache = WordCache(lambda words: cache_misses.extend(words) or list(map(len, words)))
    for words in (["a", "bb"], ["bb", "ccc"], ["a"]):
        assert cache.look_up(pa.array(words)) == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_prefix_scan_matches_cumsum_across_array_lengths(spark):
    arrays_df = spark.range(20).select(
        F.slice(F.sequence(F.lit(1), F.lit(20)), 1, F.expr("int(id)"))
    )
    for values, totals in arrays_df.select(
        arrays_df[0], prefix_scan(arrays_df[0], add)
    ).collect():
        assert totals == np.cumsum(values).tolist()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(5000).select(F.xxhash64("id"))
    bloom = BloomFilter.build(members_df, 5000)
    assert len(bloom.passing(members_df.toArrow()[0].to_numpy())) == 5000
    assert (
        len(bloom.passing(np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)))
        < 5
    )


def test_broadcasts_ids_only_within_size_limit(spark, monkeypatch):
    docs_df = spark.range(9).toDF("doc_id")
    excluded_df = spark.range(5).toDF("doc_id")
    assert joins.broadcast_if_small(excluded_df) is not excluded_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 4)
    assert joins.broadcast_if_small(excluded_df) is excluded_df
    assert joins.exclude_documents(docs_df, excluded_df).count() == 4
