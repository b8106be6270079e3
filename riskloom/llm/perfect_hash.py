"""Minimal perfect hashing: numbers distinct keys from 0 without gaps, in about four bits a key."""

from __future__ import annotations

import numpy as np


def spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below size for every key, different at every level."""
    mixed = keys.view(np.uint64) + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # the finaliser of the SplitMix64 generator
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Keys alone in their place at one level are settled there; the others go on to the next level."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[int, bytes]] = []
        while len(keys):
            size = 2 * len(keys)
            places = spots(keys, len(self.levels), size)
            counts = np.bincount(places, minlength=size)
            self.levels.append((size, np.packbits(counts == 1).tobytes()))
            keys = keys[counts[places] > 1]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; for keys it was not built from, any number or -1."""
        if not hasattr(self, "_taken"):
            taken = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for size, bits in self.levels]
            starts = np.cumsum([0, *map(np.count_nonzero, taken)])
            self._taken = [(level, level.cumsum(dtype=np.int32) + (start - 1)) for level, start in zip(taken, starts[:-1], strict=True)]
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for number, (taken, ranks) in enumerate(self._taken):
            places = spots(keys[left], number, len(taken))
            settled = taken[places]
            out[left[settled]] = ranks[places[settled]]
            left = left[~settled]
        return out

    def __getstate__(self) -> dict:
        return {"size": self.size, "levels": self.levels}
