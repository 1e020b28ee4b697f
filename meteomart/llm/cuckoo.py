"""A cuckoo filter: a compact set of hashes that forgets nothing it holds and allows deletions."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Share of the slots that may be in use. Above about 0.95, entries find no place.
LOAD = 0.8
MAX_MOVES = 500


class CuckooFilter:
    """Marks of 16 bits for 64-bit hashes, each in one of two buckets of ``SLOTS``.

    Every hash must be added once only, and removed only if it was added: then
    equal marks stand for different hashes, and none is lost when another is
    removed. A hash that was never added is found by mistake once in 8,000 times
    at most. Entries for which ``MAX_MOVES`` moves make no room are kept aside.
    """

    def __init__(self, buckets: int):
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        self.aside = np.zeros(0, dtype=np.int64)

    @classmethod
    def for_entries(cls, entries: int) -> CuckooFilter:
        """An empty filter with room for twice as many entries."""
        least = max(16, int(2 * entries / LOAD / SLOTS))
        return cls(1 << (least - 1).bit_length())

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        aside = int(np.frombuffer(data, dtype=np.int64, count=1)[0])
        out = cls(0)
        out.aside = np.frombuffer(data, dtype=np.int64, count=aside, offset=8).copy()
        out.table = np.frombuffer(data, dtype=np.uint16, offset=8 + 8 * aside).reshape(-1, SLOTS).copy()
        return out

    def to_bytes(self) -> bytes:
        return np.int64(len(self.aside)).tobytes() + self.aside.tobytes() + self.table.tobytes()

    def room(self) -> int:
        """How many more entries fit."""
        return int(self.table.size * LOAD) - int(np.count_nonzero(self.table)) - len(self.aside)

    def _second(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The other bucket of an entry, from either of its buckets."""
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        mark = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return first, self._second(first, mark), mark

    def _name(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """One number for an entry's mark and pair of buckets."""
        return np.minimum(bucket, self._second(bucket, mark)) << 16 | mark

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        first, second, mark = self._places(hashes)
        found = (self.table[first] == mark[:, None]).any(axis=1) | (self.table[second] == mark[:, None]).any(axis=1)
        return found | np.isin(self._name(first, mark), self.aside) if len(self.aside) else found

    def add(self, hashes: np.ndarray) -> None:
        """Enter hashes that the filter doesn't hold yet.

        In each turn one entry a bucket is placed. If its bucket is full, it takes
        the slot of another entry, which moves to its own other bucket.
        """
        bucket, _, mark = self._places(hashes)
        turn = 0
        while len(bucket) and turn < MAX_MOVES:
            at, first = np.unique(bucket, return_index=True)
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            moved = self.table[at, slot]
            self.table[at, slot] = mark[first]
            pushed = moved > 0
            bucket = np.append(np.delete(bucket, first), self._second(at[pushed], moved[pushed]))
            mark = np.append(np.delete(mark, first), moved[pushed])
            turn += 1
        self.aside = np.append(self.aside, self._name(bucket, mark))

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added."""
        first, second, mark = self._places(hashes)
        name = self._name(first, mark)
        while len(name):
            # Entries of the same name are removed one after the other.
            _, now = np.unique(name, return_index=True)
            left = now
            for bucket in (first, second):
                same = self.table[bucket[left]] == mark[left, None]
                hit = same.any(axis=1)
                self.table[bucket[left[hit]], same[hit].argmax(axis=1)] = 0
                left = left[~hit]
            for entry in name[left]:
                self.aside = np.delete(self.aside, np.flatnonzero(self.aside == entry)[:1])
            first, second, mark, name = (np.delete(x, now) for x in (first, second, mark, name))
