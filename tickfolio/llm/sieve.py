"""A Bloom filter over 64-bit hashes, used to drop most non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

_KEYS_PER_SLOT, _MAX_SLOTS = 4, 4 << 20
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives. At its maximum size, more keys only add false positives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, rows: int) -> BloomFilter:
        """Build a Bloom filter from the `key` column, sized for the expected number of `rows`."""
        slots = np.zeros(
            min(1 << (rows // _KEYS_PER_SLOT).bit_length(), _MAX_SLOTS), np.int64
        )
        slot = expr(f"shiftright(key, {_SLOT_SHIFT}) & {len(slots) - 1}").alias("slot")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        populated_slots = df.groupBy(slot).agg(bit_or(bitmask).alias("bits")).toArrow()
        slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False only for keys that are definitely absent."""
        slot_bits = self.slots[(keys >> _SLOT_SHIFT) & (len(self.slots) - 1)]
        maybe_present = 1
        for shift in _BIT_SHIFTS:
            maybe_present = maybe_present & (slot_bits >> ((keys >> shift) & 63))
        return maybe_present.astype(bool)
