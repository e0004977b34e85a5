"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
pass tracks only the best score and its token count, so no backtracking is needed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hazeline.llm.batches import Batches, map_arrow_batches, segment_sums, utf8_bytes
from hazeline.llm.words import SPACE, WordCache, split_before_marks

# SentencePiece's space symbol, and its penalty for unknown tokens relative to the lowest score.
METASPACE = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary piece scores and an optional SentencePiece model for text normalisation.

    With ``byte_fallback``, an unknown character counts as one token per byte. Without it,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load non-special pieces and their scores from a ``.model`` file as a unigram model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        return cls(
            scores, any(map(model.is_byte, piece_ids)), model.serialized_model_proto()
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the length of the best segmentation of the full ``text``.

    Matches the unigram model in the ``tokenizers`` library: scores are summed in double
    precision, and ties go to the path with the longest final piece.

    Emits one row per input row, including duplicates, without a shuffle. Null or empty text has
    0 tokens, null IDs are preserved, and other columns are ignored.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = UnigramTokenCounter(vocabulary)
        cache = WordCache(lambda words: list(map(counter.count, words)))
        for batch in batches:
            data, offsets = utf8_bytes(counter.normalise(batch["text"]))
            words = split_before_marks(data, offsets, counter.word_starts(data))
            counts = np.array(cache.look_up(words.distinct), np.int64)
            n_tokens = segment_sums(counts[words.codes], words.offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens})

    schema = docs.select("doc_id").schema.add("n_tokens", "long")
    return map_arrow_batches(docs.select("doc_id", "text"), count_batch_tokens, schema)


class UnigramTokenCounter:
    """Viterbi token counter for one vocabulary. Represents ``METASPACE`` as a plain space."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            key.replace(METASPACE, " "): score
            for key, score in vocabulary.scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._spans_words = (
            any(" " in piece.lstrip(" ") for piece in scores) or " " not in scores
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._normaliser = (
            vocabulary.normaliser
            and sentencepiece.SentencePieceProcessor(model_proto=vocabulary.normaliser)
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.fill_null("").to_pylist()
        normalised = (
            map(self._normaliser.normalize, raw_texts)
            if self._normaliser
            else raw_texts
        )
        return pa.array(
            [text.replace(METASPACE, " ") for text in normalised], pa.large_string()
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag the first space in each run of spaces, unless tokens can span word boundaries."""
        starts = np.zeros(len(data), bool)
        if not self._spans_words:
            starts[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        return starts

    def count(self, word: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of ``word``."""
        matches = self._automaton.iter(word)
        unknown = (1, self._unknown_score)
        if not self._alphabet.issuperset(word):
            oov_matches = [
                (i, unknown)
                for i, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *oov_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_end = -1
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        for last_index, token in matches:
            length, score = token
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if token is not unknown:
                    token_counts[end] = token_counts[end - length] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[last_index] + len(
                        word[last_index].encode()
                    )
                else:
                    token_counts[end] = token_counts[last_index] + (
                        unknown_end != last_index
                    )
                    unknown_end = end
        return token_counts[-1]
