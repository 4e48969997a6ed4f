"""A cuckoo filter over 64-bit hashes whose operations work on whole arrays.

Each key leaves a 16-bit fingerprint in one of two buckets of four slots. The
second bucket follows from the first and the fingerprint, so fingerprints can
move to make room and can be taken out again.
"""

from __future__ import annotations

import numpy as np

from ledgerwise.llm.text import mix

SLOTS = 4
MAX_LOAD = 0.85
MAX_ROUNDS = 2000


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        """An empty filter with room for at least ``n_keys`` keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n_keys, 1) / (SLOTS * MAX_LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return marks, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def has_room(self, n_keys: int) -> bool:
        return np.count_nonzero(self.slots) + n_keys <= MAX_LOAD * self.slots.size

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was added, and for about 1 in 8,000 others."""
        marks, buckets = self._prints(keys)
        here = (self.slots[buckets] == marks[:, None]).any(1)
        return here | (self.slots[self._other(marks, buckets)] == marks[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys. False, and nothing added, if they don't fit."""
        before = self.slots.copy()
        marks, at = self._prints(keys)
        for turn in range(MAX_ROUNDS):
            if not len(marks):
                return True
            _, one = np.unique(at, return_index=True)  # one key per bucket and round
            bucket, mark = at[one], marks[one]
            free = self.slots[bucket] == 0
            fits = free.any(1)
            slot = np.where(fits, free.argmax(1), turn % SLOTS)
            evicted = self.slots[bucket, slot]
            self.slots[bucket, slot] = mark
            marks[one], at[one] = evicted, self._other(evicted, bucket)
            waiting = np.ones(len(marks), bool)
            waiting[one[fits]] = False
            marks, at = marks[waiting], at[waiting]
        self.slots = before
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        marks, first = self._prints(keys)
        left = np.ones(len(keys), bool)
        for buckets in (first, self._other(marks, first)):
            todo = np.flatnonzero(left)
            while len(todo):
                _, one = np.unique(buckets[todo], return_index=True)  # one key per bucket and round
                key = todo[one]
                found = self.slots[buckets[key]] == marks[key][:, None]
                hit = found.any(1)
                self.slots[buckets[key][hit], found[hit].argmax(1)] = 0
                left[key[hit]] = False
                todo = np.delete(todo, one)
