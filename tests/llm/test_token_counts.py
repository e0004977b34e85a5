"""Tests for token counts against the tokenizers library's Unigram model. All texts are synthetic."""

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from hazeline.llm.queries import SENTENCEPIECE_FILE, get_tokenizer_path
from hazeline.llm.token_counts import (
    UnigramTokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose

# Use a small alphabet and few distinct scores so that segmentations often tie.
SMALL_VOCABULARIES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


def build_reference_model(vocabulary):
    byte_pieces = (
        [f"<0x{byte:02X}>" for byte in range(256)] if vocabulary.byte_fallback else []
    )
    pieces = [(piece, 0.0) for piece in ("<unk>", *byte_pieces)] + list(
        vocabulary.scores.items()
    )
    return Unigram(pieces, 0, vocabulary.byte_fallback)


@settings(deadline=None, max_examples=400)
@given(SMALL_VOCABULARIES, st.booleans(), st.text("abé\N{FOG}", max_size=20))
def test_counts_match_reference_for_ties_and_unknown_tokens(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert UnigramTokenCounter(vocabulary).count(text) == len(
        build_reference_model(vocabulary).tokenize(text)
    )


def test_per_word_counts_match_reference_on_full_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  spaces   and\n\n    an indent ",
        "▁ 梦 123",
        generate_prose(rng, 20_000),
    ]
    texts += [generate_prose(rng, 100) for _ in range(30)]
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE)
    )
    reference_model = build_reference_model(vocabulary)
    normalize = sentencepiece.SentencePieceProcessor(
        get_tokenizer_path(SENTENCEPIECE_FILE)
    ).normalize
    assert to_sorted_rows(
        count_tokens(create_documents_df(spark, texts, "n_tokens"), vocabulary)
    ) == [
        (doc_id, len(reference_model.tokenize(normalize(text or ""))))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("rows", [[], [(None, "a b a"), (1, "a b a"), (1, "a b a")]])
def test_tokens_can_span_words_and_every_row_is_counted(spark, rows):
    vocabulary = UnigramVocabulary({"a": -1.0, "b": -1.0, "▁": -1.0, "a▁b": -1.0})
    counts_df = count_tokens(
        create_small_df(spark, rows, "doc_id INT, text STRING"), vocabulary
    )
    assert to_sorted_rows(counts_df) == [(doc_id, 3) for doc_id, _ in rows]
