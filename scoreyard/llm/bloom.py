"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

# Each probe derives its bit index by right-shifting the hash by one of these amounts.
_PROBE_SHIFTS = (0, 18, 36)
_BITS_PER_HASH = 64
# From 1 MB to 16 MB. A saturated filter has more false positives, but never false negatives.
_MIN_BITS, _MAX_BITS = 1 << 23, 1 << 27


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded probabilistic set of hashes, with false positives but no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of uniformly distributed hashes. Scans `df` twice."""
        target_bits = 1 << (df.count() * _BITS_PER_HASH).bit_length()
        n_bits = min(max(target_bits, _MIN_BITS), _MAX_BITS)
        probes = (
            shiftrightunsigned(column, n).bitwiseAND(n_bits - 1) for n in _PROBE_SHIFTS
        )
        nonzero_words = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False means it is definitely absent."""
        maybe_present = self._is_set(hashes >> _PROBE_SHIFTS[0])
        for shift in _PROBE_SHIFTS[1:]:
            maybe_present[maybe_present] = self._is_set(hashes[maybe_present] >> shift)
        return maybe_present

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        byte = self.bits[(probes >> 3).view(np.int64) & (len(self.bits) - 1)]
        return ((byte >> (probes.astype(np.uint8) & 7)) & 1).view(bool)
