"""Minimal perfect hashing of 64-bit keys, for many keys at once."""

from __future__ import annotations

import numpy as np

from gristmill.llm.words import mixed


class PerfectHash:
    """Numbers ``n`` different keys from 0 to ``n - 1`` without storing their order.

    Each key picks a bit of a bitmap, and keys that are alone in theirs are done.
    The others pick again in the next, smaller bitmap.  A key's number is the
    count of bits set before its own.  The keys are kept at their numbers, so
    that unknown keys are recognised.
    """

    def __init__(self, keys: np.ndarray):
        bitmaps, self.sizes, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = self._places(left, len(self.sizes), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            bitmaps.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            left = left[~alone[place]]
        self.bits = np.concatenate([np.zeros(0, np.uint64), *bitmaps])
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)
        self.keys = np.empty_like(keys)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left, start = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = self._places(keys[left], level, size) + np.uint64(start)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = (self.bits[word] >> bit & np.uint64(1)) == 1
            earlier = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.before[word] + np.bitwise_count(earlier))[here]
            left, start = left[~here], start + size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that isn't among the hashed keys."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        numbers = self._numbers(keys)
        return np.where(self.keys[numbers] == keys, numbers, -1)
