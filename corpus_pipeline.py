"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the output of the previous one. Cheap filters run first to reduce the input to
the more expensive stages, and text is only modified after all matching stages have run.

Every stage processes the full text and returns an empty DataFrame for empty input. All stages but
the last preserve the input schema, including extra columns. Nulls in columns other than ``doc_id``
and ``text`` have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import quality
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.jaccard.join import drop_near_duplicates
from hazeline.llm.pii.model import fit_span_classifier
from hazeline.llm.pii.redaction import redact
from hazeline.llm.queries import (
    MIN_QUALITY_SCORE,
    encode_with_digests,
    read_training_labels,
)
from hazeline.llm.tables import read_table
from hazeline.workspace import create_scratch_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents.

    Rows are scored on text alone, with null treated as empty. Without labels, all rows are kept.
    """
    statistics = quality.compute_document_statistics(docs)
    model = quality.fit_quality_model(statistics, read_training_labels(spark, sf_dir))
    return quality.filter_by_quality_score(docs, model, MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each cluster of exact and near duplicates.

    Empty texts are duplicates of each other. Rows with a null text or id are kept, and rows that
    share an id are treated as one document.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item.

    Rows with a null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed.

    No rows are dropped or merged, and null and empty texts are left unchanged.
    """
    nested_df = docs.select(F.struct("*").alias("original"), "text")
    redacted_df = redact(nested_df, fit_span_classifier(docs))
    original, text = F.col("original"), F.col("text")
    n_chars = F.when(text != original["text"], F.length(text)).otherwise(
        original["n_chars"]
    )
    updated = original.withField("text", text).withField("n_chars", n_chars)
    return redacted_df.select(updated.alias("updated")).select("updated.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids, with a digest of the decoded text as a round-trip check.

    Returns one row per input row. A null or empty text has no tokens.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared scratch folder and read back, then deleted once the
    next stage's output has been written.
    """
    scratch_folder = create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_folder.path}/{name}")
        if previous_name:
            scratch_folder.remove(previous_name)
        previous_name = name
    return docs
