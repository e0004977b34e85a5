"""Predefined queries over a corpus directory, each taking ``(spark, data_dir)``.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe, neighbours, quality, sharding, token_counts
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.extraction.articles import extract_articles, fit_block_tree
from hazeline.llm.extraction.examples import generate_labelled_pages
from hazeline.llm.jaccard.join import jaccard_join
from hazeline.llm.pii.kinds import PII_KINDS
from hazeline.llm.pii.model import fit_span_classifier
from hazeline.llm.pii.redaction import with_pii_spans
from hazeline.llm.tables import read_table
from hazeline.workspace import materialize, new_scratch_path

NUM_SHARDS = 40
MIN_QUALITY_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_STRIDE, NEIGHBOURS = 50, 5
BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of matches.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with an exact or edited copy of a benchmark item, and the match location."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards of equal row count and return each row's location."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shuffled_shards(
        docs, new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    return sharded_docs.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the 32k SentencePiece vocabulary as a unigram model."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    statistics = materialize(quality.compute_document_statistics(docs), "statistics")
    model = quality.fit_quality_model(statistics, read_training_labels(spark, data_dir))
    return quality.score_quality(statistics, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(query_vectors, vectors, NEIGHBOURS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` spans."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_spans = with_pii_spans(docs, fit_span_classifier(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return docs_with_spans.select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.certain
        ),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(pages, fit_block_tree(generate_labelled_pages(spark)))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and the decoded text."""
    vocabulary = bpe.BpeVocabulary.from_file(get_tokenizer_path(BPE_FILE))
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
