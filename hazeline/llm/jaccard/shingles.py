"""Conversion of texts to sets of hashed word n-grams (shingles)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazeline.llm.batches import lengths_to_offsets, segment_sums
from hazeline.llm.words import ngram_hashes, split_words


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of each text's sorted, distinct shingles. No set is empty."""
    words = split_words(texts)
    shingles, offsets = ngram_hashes(words.hashes(), words.offsets, n)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_first_occurrence[offsets[:-1]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )
