"""A Bloom filter over 64-bit hashes, used to drop non-matching rows before a shuffle."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.llm.text import apply_in_chunks

# A saturated filter gives more false positives, but never false negatives.
MAX_SLOTS = 1 << 21
_HASH_SHIFTS = (46, 52, 58)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each member sets three bits of one 64-bit slot.

    The default instance matches every hash.
    """

    slots: np.ndarray = ~np.zeros(1, np.uint64)

    @classmethod
    def of(cls, members: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a hash column of a materialized DataFrame."""
        slots = np.zeros(
            min(1 << (members.count() // 4).bit_length(), MAX_SLOTS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        by_slot = members.groupBy(F.col(column).bitwiseAND(len(slots) - 1))
        indices, masks = by_slot.agg(F.bit_or(F.expr(mask_sql))).toArrow().columns
        slots[indices.to_numpy()] = masks.to_numpy()
        return cls(slots.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        return apply_in_chunks(self._has_bits, hashes)

    def _has_bits(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slots[hashes.view(np.int64) & len(self.slots) - 1]
        matches = 1
        for shift in _HASH_SHIFTS:
            matches = matches & slots >> (hashes >> shift & 63)
        return matches.astype(bool)
