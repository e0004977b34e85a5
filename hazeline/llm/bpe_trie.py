"""Batch BPE encoding of a set of words by depth-first traversal of their trie.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix (Berglund and
van der Merwe, 2023). Storing the last token of each prefix is therefore enough to reconstruct every
encoding, and prefixes shared by several words are computed only once.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from hazeline.llm.batches import lengths_to_offsets, offsets_to_segment_ids

NO_TOKEN = -1
MAX_CACHED_PAIRS = 10**6


@dataclass(frozen=True)
class Trie:
    """A trie stored as nodes in depth-first order, with words ordered by their terminal nodes."""

    words: list[bytes]
    depths: np.ndarray
    labels: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def of(cls, distinct_words: Iterable[bytes]) -> "Trie":
        """Build a trie by inserting words in sorted order.

        Each word adds one node per byte after its longest common prefix with the previous word.
        """
        words = sorted(distinct_words)
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        word_idx = offsets_to_segment_ids(offsets)
        byte_idx = np.arange(len(data))
        positions = byte_idx - offsets[word_idx]
        word_lengths = lengths[word_idx]
        prev_lengths = np.append(0, lengths)[word_idx]
        matches_prev = (positions < prev_lengths) & (
            data == data[byte_idx - prev_lengths]
        )
        prefix_lengths = np.minimum.reduceat(
            np.where(matches_prev, word_lengths, positions), offsets[:-1]
        )
        is_new = positions >= prefix_lengths[word_idx]
        return cls(
            words,
            positions[is_new] + 1,
            data[is_new],
            (positions + 1 == word_lengths)[is_new],
        )

    def __iter__(self):
        return zip(self.depths.tolist(), self.labels.tolist(), self.ends_word.tolist())


class TrieEncoder:
    """BPE encoder that computes the last token of each trie prefix. Tokens are given as bytes."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self._ids = ids
        self._tokens = {id_: token for token, id_ in ids.items()}
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # A token is reachable only if its own bytes encode to it. Record the final merge of each.
        self._origins = {token: (-1, b"", b"") for token in ids if len(token) == 1}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._meet(left, right)
            ):
                self._origins.setdefault(left + right, (rank, left, right))
        self._beginnings = {
            token[:end] for token in self._origins for end in range(len(token) + 1)
        }
        self._forget()

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map distinct, non-empty words to their token ids, packed as 32-bit integers."""
        if self._pairs_remembered > MAX_CACHED_PAIRS:
            self._forget()
        trie = Trie.of(words)
        # For each depth on the current path, track the last token, its start position and the
        # outgoing state transitions.
        height = trie.depths.max(initial=0) + 1
        last_tokens = [NO_TOKEN] * height
        token_starts = [0] * height
        transitions = [None] * height
        transitions[0], _ = self._states[b""]
        encodings = []
        for depth, label, ends_word in trie:
            transitions[depth], candidates = transitions[depth - 1][label]
            # Exactly one token ending here is compatible with the encoding of the preceding prefix.
            for token_id, length, can_follow in candidates:
                if can_follow[last_tokens[depth - length]]:
                    break
            last_tokens[depth], token_starts[depth] = token_id, depth - length
            if ends_word:
                ids = array("i")
                while depth:
                    ids.append(last_tokens[depth])
                    depth = token_starts[depth]
                ids.reverse()
                encodings.append(ids.tobytes())
        return dict(zip(trie.words, encodings, strict=True))

    def _forget(self) -> None:
        self._states = _MemoCache(self._state)
        self._candidates = _MemoCache(self._candidate)
        self._pairs_remembered = 0

    def _state(self, tail: bytes) -> tuple[Mapping, list]:
        """Return the byte transitions and candidate last tokens for a prefix ending in ``tail``."""
        suffixes = (tail[start:] for start in range(len(tail)))
        candidates = [
            self._candidates[suffix] for suffix in suffixes if suffix in self._origins
        ]
        return _MemoCache(partial(self._next_state, tail)), candidates

    def _next_state(self, tail: bytes, label: int) -> tuple[Mapping, list]:
        """Advance by one byte, keeping only the longest suffix that is a prefix of some token."""
        tail += bytes([label])
        while tail not in self._beginnings:
            tail = tail[1:]
        return self._states[tail]

    def _candidate(self, token: bytes) -> tuple[int, int, Mapping[int, bool]]:
        return (
            self._ids[token],
            len(token),
            _MemoCache(partial(self._may_follow, token)),
        )

    def _may_follow(self, right: bytes, left_id: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens."""
        self._pairs_remembered += 1
        left = self._tokens.get(left_id)
        return left is None or (
            (left, right) not in self._ranks and self._meet(left, right)
        )

    def _meet(self, left: bytes, right: bytes) -> bool:
        """Return whether two adjacent tokens both form before any merge crosses their boundary.

        Undoes their merges in reverse rank order. At each step, the pair at the boundary must not
        have an earlier merge of its own. Ties in rank go to the leftmost merge.
        """
        while len(left) > 1 or len(right) > 1:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            else:
                right, rank_limit = right_prefix, right_rank + 1
            if self._ranks.get((left, right), math.inf) < rank_limit:
                return False
        return True


class _MemoCache(dict):
    """Memoizes a function in a dict, so cache hits avoid call overhead in the inner loop."""

    __slots__ = ("_function",)

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        self[key] = value = self._function(key)
        return value
