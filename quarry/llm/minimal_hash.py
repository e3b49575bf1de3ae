"""Minimal perfect hashing: n distinct numbers take the places 0 to n - 1, in about four bits each.

Keys are thrown into a level of slots. Those that are alone in their slot stay there, the
others go on to the next level. A key's place is the number of taken slots before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quarry.llm.batches import U64, mix

#: Slots for each key of a level.
ROOM = 1.5


class Level(NamedTuple):
    """Taken slots, 64 to a number, and how many slots are taken before each of these numbers."""

    taken: np.ndarray
    before: np.ndarray


def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(mix(keys) + U64(2 * level + 1)) % U64(64 * words)).astype(np.int64)


def build(keys: np.ndarray) -> list[Level]:
    """The levels for distinct 64-bit ``keys``."""
    levels, left, placed = [], keys.astype(U64), 0
    while len(left):
        words = int(len(left) * ROOM) // 64 + 1
        slots = _slots(left, len(levels), words)
        alone = np.bincount(slots, minlength=64 * words) == 1
        taken = np.packbits(alone, bitorder="little").view("<u8")
        sizes = np.bitwise_count(taken).astype(np.int64)
        levels.append(Level(taken, placed + np.cumsum(sizes) - sizes))
        placed += int(sizes.sum())
        left = left[~alone[slots]]
    return levels


def places(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The place of each key. An unknown key gets -1 or the place of another, so compare the keys."""
    keys, found, open_ = keys.astype(U64), np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for number, (taken, before) in enumerate(levels):
        slots = _slots(keys[open_], number, len(taken))
        word, bit = slots >> 6, (slots & 63).astype(U64)
        hit = (taken[word] >> bit) & U64(1) == 1
        rank = before[word] + np.bitwise_count(taken[word] & ((U64(1) << bit) - U64(1)))
        found[open_[hit]] = rank[hit]
        open_ = open_[~hit]
    return found
