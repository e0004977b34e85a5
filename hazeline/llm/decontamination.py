"""Detect test items in training documents using seed-and-extend alignment.

Rare word trigrams from the items serve as seeds, the join key between corpus passages and items.
Only the resulting candidate pairs are aligned, so edited copies are scored without an all-pairs
comparison. The corpus is scanned twice and never shuffled; only the passages around seeds are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.alignment import GAP, MATCH, smith_waterman
from hazeline.llm.batches import (
    Batches,
    from_list_array,
    map_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from hazeline.llm.bloom import BloomFilter
from hazeline.llm.joins import exclude_documents
from hazeline.llm.words import ngram_hashes, split_words
from hazeline.workspace import materialize, materialize_and_clean_up

# Upper bound on alignment length / item length. Beyond it, gap penalties exceed the match score.
MAX_ALIGNMENT_SPAN_RATIO = 1 + MATCH // GAP


@dataclass(frozen=True)
class ContaminationSettings:
    """Seed selection and score thresholds for contamination detection.

    An n-gram of ``seed_words`` words is rare if corpus word frequencies predict at most one
    occurrence per ``2 ** rare_bits`` words. This holds however often the item itself was copied.
    The rarest n-gram in each window of ``sure_words`` words is also a seed, so an exact match of
    that length is always found.

    A match must score at least as high as an exact match of ``min_share`` of the item's words. That
    word count is clamped between ``min_words`` (or the item length, if shorter) and
    ``enough_words``.
    """

    seed_words: int = 3
    rare_bits: float = 22.0
    sure_words: int = 6
    min_share: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    def required_score(self, item_length: Column) -> Column:
        required_words = F.greatest(item_length * self.min_share, F.lit(self.min_words))
        return MATCH * F.least(item_length, required_words, F.lit(self.enough_words))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains a copy of the item.

    ``score`` is the best alignment score and ``similarity`` is its ratio to an exact copy's score.
    ``start_word`` and ``end_word`` (exclusive) locate the alignment; ties go to the last one.
    Words are split on whitespace, ignoring case, punctuation and symbols.

    Both inputs need their integer id column and ``text``; other columns are ignored. Null or empty
    texts and items shorter than a seed never match. Rows with the same id, including null, are
    grouped and reported with their best alignment.
    """
    return materialize_and_clean_up(
        lambda: _find_item_matches(docs, items, settings), "copies"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop documents that contain a copy of any item, preserving all columns.

    Rows with a null id are kept, and rows with the same id are kept or dropped together.
    """
    return exclude_documents(docs, find_contamination(docs, items, settings))


def _find_item_matches(
    docs: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    items = materialize(_tokenize_items(items, settings.seed_words), "items")
    total_words, max_item_length = items.agg(
        F.sum(F.size("words")), F.max(F.size("words"))
    ).first()
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    word_filter = BloomFilter.build(items.select(F.explode("words")), total_words or 0)
    word_counts = materialize(_count_corpus_words(docs, word_filter), "word-counts")
    seeds = materialize(_select_rare_seeds(items, word_counts, settings), "seeds")
    max_span = (max_item_length or 0) * MAX_ALIGNMENT_SPAN_RATIO
    seed_filter = BloomFilter.build(seeds.select("seed"), total_words or 0)
    passages = materialize(
        _extract_candidate_passages(docs, seed_filter, settings.seed_words, max_span),
        "passages",
    )

    similarity = (F.col("score") / (MATCH * F.col("length"))).alias("similarity")
    return (
        _align(_build_candidate_pairs(passages, seeds, items))
        .filter(F.col("score") >= settings.required_score(F.col("length")))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(F.struct("score", similarity, "start_word", "end_word")).alias("best")
        )
        .select("doc_id", "item_id", "best.*")
    )


def _tokenize_items(items: DataFrame, seed_words: int) -> DataFrame:
    """Return deduplicated items with their word and n-gram hashes and a surrogate key ``item``."""

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], keep_punctuation=False)
            hashes = words.hashes()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(hashes, words.offsets),
                    "grams": to_list_array(
                        *ngram_hashes(hashes, words.offsets, seed_words)
                    ),
                }
            )

    item_texts = items.select(F.col("item_id").cast("long"), "text")
    return (
        map_arrow_batches(
            item_texts,
            tokenize_batches,
            "item_id long, words array<long>, grams array<long>",
        )
        .filter(F.size("words") >= seed_words)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )


def _count_corpus_words(docs: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count corpus occurrences of each item word. The null ``word`` row holds the corpus total."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], keep_punctuation=False)
            hashes = words.distinct_hashes()
            hits = word_filter.passing(hashes)
            counts = np.bincount(words.codes, minlength=len(hashes))
            yield pa.record_batch({"word": hashes[hits], "uses": counts[hits]})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "uses": [len(words.codes)]}
            )

    partial_counts = map_arrow_batches(
        docs.select("text"), count_words, "word long, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_rare_seeds(
    items: DataFrame, word_counts: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    corpus_size = word_counts.agg(F.max("uses")).first()[0] or 0
    word_surprisal = F.log2((corpus_size + 1) / (F.coalesce("uses", F.lit(0)) + 1))
    item_window = Window.partitionBy("item").orderBy("place")
    lookahead = max(settings.sure_words - settings.seed_words, 0)
    is_rarest = F.col("bits") == F.min("rarest_ahead").over(
        item_window.rowsBetween(-lookahead, 0)
    )
    return (
        items.select(
            "item", F.posexplode(F.arrays_zip("words", "grams")).alias("place", "at")
        )
        .selectExpr("item", "place", "at.words AS word", "at.grams AS seed")
        .join(word_counts, "word", "left")
        .withColumn(
            "bits",
            F.sum(word_surprisal).over(
                item_window.rowsBetween(0, settings.seed_words - 1)
            ),
        )
        .filter("seed IS NOT NULL")
        .withColumn(
            "rarest_ahead", F.max("bits").over(item_window.rowsBetween(0, lookahead))
        )
        .withColumn("is_seed", (F.col("bits") >= settings.rare_bits) | is_rarest)
        .filter("is_seed")
        .select("seed", "item")
        .distinct()
    )


def _extract_candidate_passages(
    docs: DataFrame, seed_filter: BloomFilter, seed_words: int, max_span: int
) -> DataFrame:
    """Extract passages within ``max_span`` words of a seed filter hit, merging any that overlap."""

    def extract_passages(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], keep_punctuation=False)
            hashes = words.hashes()
            ngrams, ngram_offsets = ngram_hashes(hashes, words.offsets, seed_words)
            hits = seed_filter.passing(ngrams)
            doc_idx = np.searchsorted(ngram_offsets, hits, side="right") - 1
            positions = hits - ngram_offsets[doc_idx]
            starts_passage = (np.diff(doc_idx, prepend=-1) > 0) | (
                np.diff(positions, prepend=0) > 2 * max_span
            )
            hit_offsets = np.append(np.flatnonzero(starts_passage), len(hits))
            doc_idx = doc_idx[hit_offsets[:-1]]
            starts = np.maximum(positions[hit_offsets[:-1]] - max_span, 0)
            lengths = np.minimum(
                positions[hit_offsets[1:] - 1] + max_span,
                np.diff(words.offsets)[doc_idx],
            )
            lengths -= starts
            passage_words = hashes[
                concat_ranges(words.offsets[doc_idx] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "words": to_list_array(passage_words, lengths_to_offsets(lengths)),
                    "hits": to_list_array(ngrams[hits], hit_offsets),
                    "places": to_list_array(positions, hit_offsets),
                }
            )

    schema = "doc_id long, start long, words array<long>, hits array<long>, places array<long>"
    passages = map_arrow_batches(docs, extract_passages, schema)
    return passages.withColumn("passage", F.xxhash64("doc_id", "start", "words"))


def _build_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Join passages to items on seeds and trim each passage to the item's possible alignment span.

    Passages are sized for the longest item, so trimming avoids wasted work on shorter items.
    """
    max_span = F.size("item_words") * MAX_ALIGNMENT_SPAN_RATIO
    start = F.greatest(F.col("first_seed") - max_span, "start")
    offset = start - F.col("start")
    length = F.col("last_seed") + max_span - start
    trimmed_words = F.slice("words", offset.cast("int") + 1, length.cast("int"))
    return (
        passages.select("passage", F.inline(F.arrays_zip("hits", "places")))
        .toDF("passage", "seed", "place")
        .join(seeds, "seed")
        .groupBy("passage", "item")
        .agg(F.min("place").alias("first_seed"), F.max("place").alias("last_seed"))
        .join(passages.drop("hits", "places"), "passage")
        .join(items.selectExpr("item", "item_id", "words AS item_words"), "item")
        .withColumns({"start": start, "words": trimmed_words})
    )


def _align(pairs: DataFrame) -> DataFrame:
    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            item_keys = batch["item"].to_numpy()
            for row_indices in np.split(
                np.arange(len(batch)), np.flatnonzero(np.diff(item_keys)) + 1
            ):
                group = batch.slice(row_indices[0], len(row_indices))
                item_words = group["item_words"][0].values.to_numpy()
                scores, starts, ends = smith_waterman(
                    item_words, *from_list_array(group["words"])
                )
                yield pa.record_batch(
                    {
                        "doc_id": group["doc_id"],
                        "item_id": group["item_id"],
                        "length": np.full(len(group), len(item_words)),
                        "score": scores,
                        "start_word": group["start"].to_numpy() + starts,
                        "end_word": group["start"].to_numpy() + ends,
                    }
                )

    schema = "doc_id long, item_id long, length long, score long, start_word long, end_word long"
    return map_arrow_batches(pairs.sortWithinPartitions("item"), align_batches, schema)
