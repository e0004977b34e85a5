"""Test BPE encoding and decoding against the tokenizers library. All texts are synthetic."""

import random
from array import array

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from hazeline.llm.bpe import BpeVocabulary, decode, encode, encode_and_decode
from hazeline.llm.bpe_trie import Trie, TrieEncoder
from hazeline.llm.queries import BPE_FILE, get_tokenizer_path
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose

EDGE_CASE_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "　", "​"),
    *(
        "a",
        "the",
        "The",
        "'s",
        "'LL",
        "'",
        "7",
        "2024",
        "²",
        ".",
        "!!",
        "é",
        "ß",
        "×",
        "Ġ",
        "梦",
    ),
    *(
        "\N{FOG}",
        "\N{COMBINING DIAERESIS}",
        "<|endoftext|>",
        "<|",
        "====",
        "aaaa",
        "_",
        "ª",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.from_file(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BPE_FILE))


@pytest.mark.parametrize("seed", range(40))
def test_trie_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    words = {"".join(rng.choices("aab", k=rng.randint(1, 16))) for _ in range(300)}
    encoded = TrieEncoder(
        {token.encode(): token_id for token, token_id in token_to_id.items()},
        [(left.encode(), right.encode()) for left, right in merges],
    ).encode(map(str.encode, words))
    reference_model = BPE(token_to_id, merges)
    assert encoded == {
        word.encode(): array(
            "i", [token.id for token in reference_model.tokenize(word)]
        ).tobytes()
        for word in words
    }


def test_trie_stores_shared_prefix_once():
    trie = Trie.of([b"b", b"ac", b"a", b"ab"])
    nodes = [(depth, chr(label), is_terminal) for depth, label, is_terminal in trie]
    assert nodes == [(1, "a", True), (2, "b", True), (2, "c", True), (1, "b", True)]


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library
):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 30_000), " " * 5000, "=" * 5001]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(3000)
    ]
    texts += [
        f"a{char}a 1{char}1 .{char}. {char} b {char}" for char in map(chr, range(0x300))
    ]
    docs_df = create_documents_df(spark, texts, "token_ids")
    assert to_sorted_rows(encode_and_decode(docs_df, vocabulary)) == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 50257, 10**6], k=8) for _ in range(300)
    ]
    rows = [(ids, "old") for ids in [*id_lists, None, [None, -1, 64]]]
    tokens_df = create_small_df(spark, rows, "token_ids ARRAY<INT>, text STRING")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [row.text for row in decode(tokens_df, vocabulary).collect()] == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a"), (1, "a"), (1, "a")]])
def test_encodes_every_row(spark, vocabulary, rows):
    encoded_df = encode(
        create_small_df(spark, rows, "doc_id INT, text STRING"), vocabulary
    )
    expected = [(doc_id, [64] if text else [], text or "") for doc_id, text in rows]
    assert to_sorted_rows(decode(encoded_df, vocabulary)) == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BpeVocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))
