"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import os
import re
import subprocess
import sys
import zlib

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hazeline.llm import queries
from hazeline.llm.tables import SCHEMAS, read_table
from hazeline.session import create_small_df
from hazeline.workspace import materialize
from tests.comparing import to_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_extra_columns
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_pii import plain_spans


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def test_shard_manifest_lists_every_document(spark, sample_dir, texts):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    assert to_sorted_rows(manifest_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    expected_slots = [divmod(index, len(texts) // 40) for index in range(len(texts))]
    assert to_sorted_rows(manifest_df, "shard", "slot") == expected_slots


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    scores = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.index
    ]
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").join(scores, on="doc_id")
    assert (labels.predicted == labels.quality)[labels.held_out].mean() > 0.97

    labels.loc[labels.held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = to_sorted_rows(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert [score for _, score in rerun_scores] == pytest.approx(
        list(scores.score), abs=1e-8
    )


def test_pii_counts_and_spans_match_reference(spark, sample_dir, texts):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in plain_spans(texts[doc_id])
        ]
        pii_types = [span.split(":")[0] for span in expected_spans]
        assert counts == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(spans.split(","))
        assert spans == "" or re.search("[0-9@]", texts[doc_id])


def test_extracts_article_text_from_every_page(spark, sample_dir):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{sample_dir}/pages.parquet").values:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_rows(queries.page_articles(spark, sample_dir)) == sorted(expected)


def test_queries_run_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(corpus_pipeline.__file__)!r})
from hazeline.llm import queries
from hazeline.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for query in (queries.benchmark_copies, queries.unigram_token_counts, queries.bpe_round_trip):
    assert query(spark, {os.path.abspath(sample_dir)!r}).collect()
"""
    environment = {
        key: value for key, value in os.environ.items() if key != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    edge_case_rows = [
        (-1 - index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = read_table(spark, sample_dir, "documents")
    docs = docs.union(
        create_small_df(
            spark, [*edge_case_rows, *edge_case_rows, (None,) * 5], SCHEMAS["documents"]
        )
    )
    stage_dfs = [
        with_extra_columns(docs, "original", "updated", "score", "class_id", "item_id")
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, redacted, encoded = (
        df.where("doc_id >= 0").toPandas().set_index("doc_id").sort_index()
        for df in stage_dfs
    )

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    assert (labels.doc_id.isin(filtered.index) == labels.quality).mean() > 0.98
    assert filtered.equals(raw.loc[filtered.index])
    representative_indices = [
        index
        for index, class_id, _ in brute_force_clusters(list(filtered.text))
        if index == class_id
    ]
    assert deduplicated.equals(filtered.iloc[representative_indices]) and len(
        deduplicated
    ) < len(filtered)
    benchmark_items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert (
        decontaminated.equals(deduplicated[~is_contaminated]) and is_contaminated.any()
    )
    assert (
        decontaminated.text.map(plain_spans).any()
        and not redacted.text.map(plain_spans).any()
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert (
        (redacted.text == decontaminated.text)
        | decontaminated.text.str.contains("[0-9@]")
    ).all()

    reference_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BPE_FILE)
    )
    expected_ids = redacted.text.map(
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert (encoded.n_tokens == expected_ids.map(len)).all()
    assert (
        encoded.ids_sha256
        == expected_ids.map(lambda token_ids: sha256(",".join(map(str, token_ids))))
    ).all()
    assert (encoded.decoded_sha256 == redacted.text.map(sha256)).all()


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
