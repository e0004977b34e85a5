"""Test the quality classifier on held-out data and against NumPy. All texts are synthetic."""

import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import quality
from hazeline.llm.text_statistics import compute_text_statistics
from hazeline.session import create_small_df
from hazeline.workspace import materialize
from tests.comparing import to_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_extra_columns,
    words,
)

TRAINING_SIZE = 400
INVERT_AFTER_FORK_SCRIPT = """
import os
import numpy as np
from hazeline.llm.quality import ridge_inverse

gram = np.ones((512, 512))
if os.fork() == 0:
    os._exit(0)
assert np.allclose(ridge_inverse(gram, 0.3) @ (gram + 0.3 * np.eye(512)), np.eye(512))
"""


@pytest.fixture(scope="module")
def texts():
    """Generate prose, with every fourth text deliberately corrupted in one of three ways."""
    rng = random.Random(1)

    def generate_low_quality_text(word_count):
        uppercase_text = "!! ".join(words(rng, 10)).upper()
        return rng.choice(
            [
                "### ".join(words(rng, word_count)),
                uppercase_text * 9,
                "again " * word_count,
            ]
        )

    sizes = [rng.randint(30, 400) for _ in range(600)]
    return [
        generate_prose(rng, size) if i % 4 else generate_low_quality_text(size)
        for i, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def statistics(spark, texts):
    docs_df = create_documents_df(spark, texts + EDGE_CASE_TEXTS, "statistics", "y")
    return materialize(quality.compute_document_statistics(docs_df), "statistics")


def make_label_table(spark, rows):
    return with_extra_columns(
        create_small_df(spark, rows, "doc_id BIGINT, quality INT"), "statistics"
    )


@pytest.fixture(scope="module")
def model(spark, statistics):
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(TRAINING_SIZE)]
    labels_df = make_label_table(
        spark, rows + rows[:9] + [(None, 1), (500, None), (501, 7), (9999, 0)]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "MIN_ROWS_PER_TASK", 100)
        return quality.fit_quality_model(statistics, labels_df)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = quality.FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)
    squared_distances = np.sum((points[:, None] - points) ** 2, axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_summed_normal_equations_match_ridge_fit_on_all_rows(model, texts):
    features = model.features(compute_text_statistics(pa.array(texts[:TRAINING_SIZE])))
    centred_labels = (np.arange(TRAINING_SIZE) % 4 > 0) - 0.75
    expected = np.linalg.lstsq(
        features.T @ features + 0.3 * np.eye(512), features.T @ centred_labels
    )[0]
    np.testing.assert_allclose(model.weights, expected, atol=1e-9)
    assert model.examples == TRAINING_SIZE


def test_ridge_inverse_works_after_fork():
    repo_root = Path(quality.__file__).parents[2]
    subprocess.run(
        [sys.executable, "-c", INVERT_AFTER_FORK_SCRIPT],
        cwd=repo_root,
        check=True,
        timeout=60,
    )


def test_classifies_held_out_texts_and_scores_edge_cases(statistics, model):
    scores = np.array(to_sorted_rows(quality.score_quality(statistics, model)))[:, 1]
    assert (
        len(scores) == 600 + len(EDGE_CASE_TEXTS)
        and ((scores >= 0) & (scores <= 1)).all()
    )
    assert (
        np.mean(
            (scores[TRAINING_SIZE:600] >= 0.7)
            == (np.arange(TRAINING_SIZE, 600) % 4 > 0)
        )
        > 0.98
    )
    assert scores[600] == scores[601]


def test_statistics_are_independent_of_batch_and_cover_full_text():
    long_text = generate_prose(random.Random(2), 30_000)
    batch_stats = compute_text_statistics(
        pa.array([*EDGE_CASE_TEXTS, long_text, long_text + " ###"])
    )
    assert (batch_stats[-2] == compute_text_statistics(pa.array([long_text]))[0]).all()
    assert (batch_stats[-2] != batch_stats[-1]).any() and not batch_stats[:2].any()


def test_calibration_pools_non_monotonic_bins():
    bins = np.array([(2, 0.0, 0), (2, 2.0, 2), (6, 12.0, 2), (1, 3.0, 1)])
    knots, probabilities = quality.pool_adjacent_violators(bins)
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_filter_keeps_high_quality_rows_with_all_columns_and_duplicates(
    spark, texts, model
):
    docs_df = create_documents_df(spark, texts[:8], "score")
    duplicated_df = docs_df.union(docs_df)
    assert to_sorted_rows(
        quality.filter_by_quality_score(duplicated_df, model, 0.7)
    ) == to_sorted_rows(duplicated_df.filter("doc_id % 4 > 0"))
    assert quality.filter_by_quality_score(docs_df.limit(0), model, 0.7).isEmpty()


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_single_class_or_empty_labels_yield_constant_score(
    spark, statistics, rows, score
):
    model = quality.fit_quality_model(
        statistics, make_label_table(spark, rows), n_features=8
    )
    assert set(to_sorted_rows(quality.score_quality(statistics, model), "score")) == {
        (score,)
    }
    assert quality.filter_by_quality_score(
        create_documents_df(spark, [None]), model, 0.7
    ).count() == (score > 0)
