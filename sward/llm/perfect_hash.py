"""A minimal perfect hash: n known keys get the slots 0 to n - 1, any other key gets none."""

from __future__ import annotations

import numpy as np
import xxhash

from sward.llm.words import mixed

#: Places for each key that a level still has to put, and the most levels.
SPACE, LEVELS = 2, 40


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level * 0x9E3779B9)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Keys that have a place of their own in a level get its slot; the rest try the next level.

    The keys are stored in the order of their slots, and a slot counts only if its key is the one asked
    for. Keys still left after the last level, whose hashes are equal, are looked up by name.
    """

    def __init__(self, keys: list[bytes]):
        hashes, left = _hashes(keys), np.arange(len(keys))
        slots, self.levels, taken = np.zeros(len(keys), np.int64), [], 0
        while len(left) and len(self.levels) < LEVELS:
            size = SPACE * len(left)
            place = _places(hashes[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            level = np.where(alone, np.cumsum(alone) - 1 + taken, -1).astype(np.int32)
            self.levels.append(level)
            own = level[place]
            slots[left[own >= 0]] = own[own >= 0]
            taken, left = taken + int(alone.sum()), left[own < 0]
        self.rest = {keys[i]: taken + n for n, i in enumerate(left)}
        slots[left] = np.arange(taken, len(keys))
        ordered = [keys[i] for i in np.argsort(slots)]
        self.starts = np.cumsum([0, *map(len, ordered)])
        self.text = b"".join(ordered)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def keys(self) -> list[bytes]:
        """All keys in the order of their slots."""
        at = self.starts.tolist()
        return [self.text[a:b] for a, b in zip(at, at[1:], strict=False)]

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key, -1 for one that isn't known."""
        found = np.full(len(keys), -1, np.int64)
        hashes, left = _hashes(keys), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            own = level[_places(hashes[left], i, len(level))]
            found[left[own >= 0]] = own[own >= 0]
            left = left[own < 0]
        at = self.starts
        same = [self.text[a:b] == k for a, b, k in zip(at[found].tolist(), at[found + 1].tolist(), keys, strict=True)]
        found[~np.array(same, bool)] = -1
        for i, key in enumerate(keys) if self.rest else ():
            found[i] = self.rest.get(key, found[i])
        return found
