"""A size-limited Bloom filter that is built with Spark and probed in Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 512
MIN_BITS, MAX_BITS = 2**23, 2**28
PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most ``MAX_BITS`` bits.

    Overfilling it increases the false positive rate but never causes false negatives.
    """

    cells: np.ndarray

    @classmethod
    def build(cls, hashes_df: DataFrame, expected_count: int) -> "BloomFilter":
        """Build a filter from one column of about ``expected_count`` uniform 64-bit hashes."""
        num_bits = min(
            max(2 ** (BITS_PER_HASH * expected_count).bit_length(), MIN_BITS), MAX_BITS
        )
        bit_indices = [
            F.shiftright(hashes_df[0], shift).bitwiseAND(num_bits - 1)
            for shift in PROBE_SHIFTS
        ]
        nonzero_cells = (
            hashes_df.select(F.explode(F.array(*bit_indices)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidate_indices = np.arange(len(hashes))
        for shift in PROBE_SHIFTS:
            bit_indices = (hashes >> shift) & (64 * len(self.cells) - 1)
            is_set = (self.cells[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            candidate_indices = candidate_indices[is_set]
            hashes = hashes[is_set]
        return candidate_indices
