"""Text quality statistics for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    utf8_bytes,
)
from hazeline.llm.words import TokenizedTexts, ngram_hashes, split_words

# ASCII character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
SHORT_WORD_CHARS = 3
STATISTICS_COUNT = len(CHARACTER_CLASSES) + 8


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS_COUNT`` features per full text; zeros for null or empty text.

    Ratios are square-root transformed and sizes are log transformed to stabilise their variance.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[words.codes], words.offsets) / np.maximum(
            word_counts, 1
        )

    ratios = [
        *_character_class_ratios(texts),
        mean_over_words(word_lengths <= SHORT_WORD_CHARS),
        mean_over_words(~has_letter),
        *_repetition_ratios(words.codes, words.offsets),
        _duplicate_trigram_ratio(words),
        _duplicate_line_ratio(texts),
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            np.log1p(word_counts),
            np.log1p(mean_over_words(word_lengths)),
        ]
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    num_classes = len(CHARACTER_CLASSES) + 1
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    positions = np.flatnonzero(byte_classes)
    bin_indices = (
        offsets_to_segment_ids(np.searchsorted(positions, offsets)) * num_classes
        + byte_classes[positions]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts.T[1:] / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratios: across all values, and for its most frequent value."""
    keys = offsets_to_segment_ids(offsets) << 32 | values.astype(np.uint32)
    unique_keys, counts = np.unique(keys, return_counts=True)
    duplicate_counts, max_duplicate_counts = np.zeros((2, len(offsets) - 1), np.int64)
    np.add.at(duplicate_counts, unique_keys >> 32, counts - 1)
    np.maximum.at(max_duplicate_counts, unique_keys >> 32, counts - 1)
    totals = np.maximum(np.diff(offsets), 1)
    return duplicate_counts / totals, max_duplicate_counts / totals


def _duplicate_trigram_ratio(words: TokenizedTexts) -> np.ndarray:
    return _repetition_ratios(*ngram_hashes(words.hashes(), words.offsets, 3))[0]


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    is_non_empty = pc.binary_length(lines).to_numpy() > 0
    line_counts = segment_sums(
        is_non_empty, lengths_to_offsets(lines_per_text.value_lengths().to_numpy())
    )
    return _repetition_ratios(
        lines.dictionary_encode().indices.to_numpy()[is_non_empty],
        lengths_to_offsets(line_counts),
    )[0]
