"""A minimal perfect hash function over 256-bit digests.

Follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017): keys are
hashed into a bit array, collision-free keys set their bit, and colliding keys are rehashed at the next level. A
key's slot is the rank of its bit (the number of set bits before it). This takes about three bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foilwake.llm.words import mix64

_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of the ``n`` keys it was built from to a unique slot in ``0 .. n - 1``.

    Keys are the rows of a uint64 matrix. ``bits`` stores the concatenated levels, with bit lengths in ``level_sizes``.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for the given keys, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("A perfect hash needs distinct keys.")
            size = 8 * (len(keys) // 4 + 1)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or another key's slot, so callers must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_to_positions(keys[pending], level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        state = mix64(state ^ word)
    return (state % np.uint64(size)).astype(np.int64)
