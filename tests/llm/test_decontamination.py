"""Test seed-and-align matching against all-pairs Smith-Waterman. All texts are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import decontamination
from hazeline.llm.alignment import smith_waterman
from hazeline.llm.batches import lengths_to_offsets
from hazeline.llm.decontamination import drop_contaminated, find_contamination
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    with_extra_columns,
    words,
)


def reference_score(item, text):
    best_score, row = 0, [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for index, text_word in enumerate(text):
            diagonal_score = prev_row[index] + (2 if item_word == text_word else -1)
            row.append(max(0, diagonal_score, prev_row[index + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def create_items_df(spark, rows):
    return with_extra_columns(
        create_small_df(spark, rows, "item_id BIGINT, text STRING"), "doc_id"
    )


SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@settings(deadline=None)
@given(SEQUENCES, st.lists(SEQUENCES, min_size=1, max_size=4))
def test_batched_alignment_matches_per_passage_alignment(item, passages):
    concatenated = np.array(
        [word for passage in passages for word in passage], np.int64
    )
    alignments = smith_waterman(
        np.array(item), concatenated, lengths_to_offsets(list(map(len, passages)))
    )
    for passage, score, start, end in zip(passages, *alignments, strict=True):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [words(rng, count) for count in (14, 20, 30, 45, 60)]
    snippets = [
        *items,
        *(replace_random_words(rng, item, len(item) // 5) for item in items),
        *(item[:9] + ["new", "words"] + item[9:11] + item[12:] for item in items),
        *(item[3:16] for item in items),
        *(item[:6] for item in items),
        *(rng.sample(item, len(item)) for item in items),
        *[replace_random_words(rng, items[2], 6)] * 25,
        *[[]] * 20,
    ]
    texts = [
        words(rng, rng.choice([0, 9, 250])) + snippet + words(rng, 30)
        for snippet in snippets
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(item, text)) >= min(max(len(item), 14), 26)
    ]
    docs_df = create_documents_df(
        spark, list(map(" ".join, texts)), "item_id", "words", "score"
    )
    items_df = create_items_df(spark, list(enumerate(map(" ".join, items))))
    assert (
        to_sorted_rows(
            find_contamination(docs_df, items_df), "doc_id", "item_id", "score"
        )
        == expected
    )
    assert len(expected) == 45


def test_locates_match_in_long_text_with_edge_case_and_duplicate_rows(spark):
    rng = random.Random(2)
    item = words(rng, 20)
    long_text = " ".join(words(rng, 40_000)) + " -- " + ",\n".join(item).upper() + "!"
    docs_df = create_documents_df(spark, [long_text, *EDGE_CASE_TEXTS])
    text = " ".join(item)
    items_df = create_items_df(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "a")]
    )
    assert to_sorted_rows(find_contamination(docs_df.union(docs_df), items_df)) == [
        (0, item_id, 40, 1.0, 40_000, 40_020) for item_id in (None, 1)
    ]


def test_aligns_short_item_only_near_its_own_seeds(spark, monkeypatch):
    rng = random.Random(3)
    short_item, long_item = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("s", 20), ("l", 900))
    )
    text = (
        words(rng, 4000) + short_item + words(rng, 500) + long_item + words(rng, 4000)
    )
    original_align = decontamination._align
    passage_lengths = {}

    def align_spy(pairs_df):
        passage_lengths.update(
            to_sorted_rows(pairs_df.selectExpr("item_id", "size(words) AS length"))
        )
        return original_align(pairs_df)

    monkeypatch.setattr(decontamination, "_align", align_spy)
    items_df = create_items_df(
        spark, [(1, " ".join(short_item)), (2, " ".join(long_item))]
    )
    assert to_sorted_rows(
        find_contamination(create_documents_df(spark, [" ".join(text)]), items_df)
    ) == [
        (0, 1, 40, 1.0, 4000, 4020),
        (0, 2, 1800, 1.0, 4520, 5420),
    ]
    assert passage_lengths[1] < 7 * len(short_item)


def test_empty_inputs_yield_no_contamination(spark):
    docs_df = create_documents_df(spark, ["some words of text", None], "item_id")
    assert to_sorted_rows(
        drop_contaminated(docs_df, create_items_df(spark, []))
    ) == to_sorted_rows(docs_df)
    assert find_contamination(
        docs_df.limit(0), create_items_df(spark, [(1, "a b c d")])
    ).isEmpty()
