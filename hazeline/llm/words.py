"""Split batches of text into dictionary-encoded words, so each distinct word is processed once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeline.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

SPACE = ord(" ")

# Odd multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes.view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return self.distinct_hashes()[self.codes]


def split_words(texts: pa.Array, keep_punctuation: bool = True) -> TokenizedTexts:
    """Lowercase texts and split on whitespace, optionally stripping punctuation and symbols."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    if not keep_punctuation:
        non_alnum = pc.invert(pc.utf8_is_alnum(distinct))
        stripped = pc.replace_substring_regex(
            distinct.filter(non_alnum), r"[^\pL\pM\pN]+", ""
        )
        distinct = pc.replace_with_mask(distinct, non_alnum, stripped)
    is_word = (pc.binary_length(distinct).to_numpy() > 0)[codes]
    counts = segment_sums(
        is_word, lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    return TokenizedTexts(distinct, codes[is_word], lengths_to_offsets(counts))


def split_before_marks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split UTF-8 texts before each flagged byte. Concatenating the parts restores the texts."""
    boundaries = np.append(split_mask, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedTexts(
        parts.dictionary, parts.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. Texts under ``n`` words yield one n-gram."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes.view(np.uint64)
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for position in range(n):
        hashes += padded[position : position + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= HASH_MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(lengths - n + 1, 1)
    return hashes[concat_ranges(padded_offsets[:-1], counts)].view(
        np.int64
    ), lengths_to_offsets(counts)


class WordCache:
    """Per-word cache of ``compute`` results, cleared when its estimated size exceeds the limit."""

    MAX_BYTES = 80 * 2**20
    BYTES_PER_ENTRY = 120
    BYTES_PER_CHARACTER = 4

    def __init__(self, compute: Callable[[list[str]], Sequence]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def look_up(self, distinct_words: pa.Array) -> list:
        if self._bytes > self.MAX_BYTES:
            self._known, self._bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in self._known]
        self._known.update(zip(misses, self._compute(misses), strict=True))
        self._bytes += self.BYTES_PER_ENTRY * len(misses)
        self._bytes += self.BYTES_PER_CHARACTER * sum(map(len, misses))
        return list(map(self._known.__getitem__, words))
