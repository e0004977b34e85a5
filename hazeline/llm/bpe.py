"""Byte-level BPE encoding and decoding, using one trie per batch to encode uncached words."""

import json
import re
import string
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers.pre_tokenizers import ByteLevel

from hazeline.llm.batches import (
    Batches,
    map_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
    utf8_bytes,
)
from hazeline.llm.bpe_trie import TrieEncoder
from hazeline.llm.words import SPACE, WordCache, split_before_marks

# In a byte-level vocabulary these bytes map to themselves; the rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# ASCII and Latin-1 letters in UTF-8, with an optional leading space. A match is always one word.
PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]+(?![A-Za-z])|\xc3[^\x97\xb7])+")


@dataclass(frozen=True)
class BpeVocabulary:
    """Token ids, merges in rank order, and added tokens, which are matched literally."""

    ids: Mapping[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: Mapping[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "BpeVocabulary":
        """Read a ``tokenizers`` JSON file. Any but plain byte-level BPE raises ``ValueError``."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or any(re.search(r"\s", token["content"]) for token in added)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
        )
        token_bytes = {
            token: token.translate(unicode_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {token_bytes[token]: id_ for token, id_ in model["vocab"].items()},
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            {token["content"].encode(): token["id"] for token in added},
        )

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
        id_to_token = {
            id_: token for token, id_ in (*self.ids.items(), *self.added.items())
        }
        return pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)],
            pa.binary(),
        )


def encode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``token_ids``, matching ``tokenizers`` output.

    No special tokens are inserted and there is no truncation or padding; added tokens that appear
    in the text are mapped to their ids. Returns one row per input row, including duplicates,
    without a shuffle. Null or empty text yields no tokens, null ids are preserved, and other
    columns are ignored.
    """
    return map_arrow_batches(
        docs.select("doc_id", "text"),
        lambda batches: _encode_batches(batches, vocabulary),
        _encoded_schema(docs),
    )


def decode(df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Added tokens are included in the output. Null lists, null ids and out-of-vocabulary ids decode
    to the empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    df = df.drop("text")
    token_bytes = vocabulary.spellings()
    schema = df.withColumn("text", F.lit(None).cast("string")).schema
    return map_arrow_batches(
        df, lambda batches: _decode_batches(batches, token_bytes), schema
    )


def encode_and_decode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Run ``encode`` then ``decode``, using one Python worker per task instead of two."""
    return map_arrow_batches(
        docs.select("doc_id", "text"),
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary), vocabulary.spellings()
        ),
        _encoded_schema(docs).add("text", "string"),
    )


def _encoded_schema(docs: DataFrame) -> StructType:
    return docs.select("doc_id").schema.add("token_ids", ArrayType(IntegerType()))


def _encode_batches(batches: Batches, vocabulary: BpeVocabulary) -> Batches:
    encoder = TextEncoder(vocabulary)
    cache = WordCache(encoder.encode_chunks)
    for batch in batches:
        data, offsets = utf8_bytes(batch["text"])
        chunks = split_before_marks(data, offsets, encoder.safe_cuts(data, offsets))
        packed_ids = cache.look_up(chunks.distinct.cast(pa.large_binary()))
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        distinct_lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
        )
        lengths = distinct_lengths[chunks.codes]
        token_ids = to_list_array(
            ids[
                concat_ranges(
                    lengths_to_offsets(distinct_lengths)[chunks.codes], lengths
                )
            ],
            lengths_to_offsets(segment_sums(lengths, chunks.offsets)),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _decode_batches(batches: Batches, token_bytes: pa.Array) -> Batches:
    unknown_id = len(token_bytes) - 1
    for batch in batches:
        id_lists = batch["token_ids"]
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        texts = pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )
        yield batch.append_column("text", texts)


class TextEncoder:
    """Pre-tokenizes text into added tokens and words, and encodes the distinct words with a trie."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._trie = TrieEncoder(vocabulary.ids, vocabulary.merges)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {
            text: array("i", [id_]).tobytes() for text, id_ in vocabulary.added.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._literals = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        byte_values = np.arange(256)
        self._is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
        self._ends_letters = (byte_values < 0x80) & ~self._is_letter
        self._ends_letters[list(b"".join(self._added))] = False
        self._begins_word = ~np.isin(byte_values, WHITESPACE_LEAD_BYTES)
        self._begins_word[[text[0] for text in self._added]] = False

    def safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes where the tokenizer starts a word regardless of context.

        Boundaries fall at the end of a run of ASCII letters, at the last space or newline before a
        word, and at the start of a word after a newline. Most resulting chunks are single words.
        """
        precedes_word = np.append(self._begins_word[data[1:]], False)[: len(data)]
        precedes_word[offsets[offsets > 0] - 1] = False
        is_line_end = precedes_word & (data == ord("\n"))
        is_boundary = is_line_end | (precedes_word & (data == SPACE))
        is_boundary[1:] |= is_line_end[:-1] | (
            self._is_letter[data[:-1]] & self._ends_letters[data[1:]]
        )
        return is_boundary

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct text chunk, packed as 32-bit integers."""
        split_chunks = {
            chunk: self._split(chunk)
            for chunk in chunks
            if not PLAIN_WORD_PATTERN.fullmatch(chunk) or self._literals.search(chunk)
        }
        words = set(chunks).difference(split_chunks).union(*split_chunks.values())
        encoded = self._trie.encode(words) | self._added
        encoded |= {
            chunk: b"".join(map(encoded.get, parts))
            for chunk, parts in split_chunks.items()
        }
        return list(map(encoded.__getitem__, chunks))

    def _split(self, chunk: bytes) -> list[bytes]:
        """Split a chunk on added tokens and pre-tokenize the text between them into words."""
        parts = []
        for segment in self._literals.split(chunk):
            if segment in self._added:
                parts.append(segment)
            else:
                text = segment.decode()
                spans = self._splitter.pre_tokenize_str(text)
                parts += [text[start:end].encode() for _, (start, end) in spans]
        return parts
