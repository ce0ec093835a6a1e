"""SuperMinHash signatures: one random permutation of the slots per element.

Element ``i`` offers the value ``level + r`` to the slot that its permutation
puts at ``level``; a slot keeps the smallest offer. As an element never offers
two values of one level to the same slot, the slots are correlated in a way
that lowers the variance of the similarity estimate. Levels above the largest
kept one can't change anything, so large sets stop after the first few.
"""

from __future__ import annotations

import numpy as np

from loanbook.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_BITS = np.uint64(48)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """Smallest offers per slot (unsigned 64-bit) of a non-empty set of hashes."""
    kept = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    rows = np.arange(len(elements))
    order, steps = None, _STEP * np.arange(1, slots + 1, dtype=np.uint64)
    for level in range(slots):
        drawn = mix(elements + steps[level])
        pick = level + (drawn % np.uint64(slots - level)).astype(np.int64)
        if level == 0:
            slot, first = pick, pick
        else:
            if order is None:  # the permutations are only kept for sets that need a second level
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
                order[rows, first] = 0
                order[:, 0] = first
            slot = order[rows, pick]
            order[rows, pick] = order[:, level]
            order[:, level] = slot
        np.minimum.at(kept, slot, (np.uint64(level) << _LEVEL_BITS) | (drawn >> np.uint64(16)))
        if kept.max() < np.uint64(level + 1) << _LEVEL_BITS:
            break
    return kept
