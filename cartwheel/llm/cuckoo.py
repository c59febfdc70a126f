"""A cuckoo filter: a compact set of 64-bit digests that also forgets them.

Each digest is held as a 16-bit mark in one of two buckets of four slots. The
filter never misses a digest that it holds; it reports about one absent digest
in 8,000 as held, which the caller's stored keys settle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

SLOTS = 4
MAX_KICKS = 200


class FilterFull(Exception):
    """No slot was free for a digest; rebuild the filter with more room."""


class CuckooFilter:
    def __init__(self, room: int = 1024):
        buckets = 1
        while buckets * SLOTS * 0.9 < room:
            buckets *= 2
        self._mask = buckets - 1
        self._slots = array("H", bytes(2 * buckets * SLOTS))

    @property
    def room(self) -> int:
        return len(self._slots)

    @classmethod
    def holding(cls, digests: Iterable[int], room: int) -> CuckooFilter:
        """A filter with the given digests and at least ``room`` slots, larger if they do not fit."""
        digests = list(digests)
        while True:
            made = cls(room)
            try:
                for digest in digests:
                    made.add(digest)
                return made
            except FilterFull:
                room = made.room * 2

    def _places(self, digest: int) -> tuple[int, int, int]:
        mark = (digest >> 48 & 0xFFFF) or 1
        first = digest & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot_of(self, bucket: int, mark: int) -> int | None:
        start = bucket * SLOTS
        for slot in range(start, start + SLOTS):
            if self._slots[slot] == mark:
                return slot
        return None

    def add(self, digest: int) -> None:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            free = self._slot_of(bucket, 0)
            if free is not None:
                self._slots[free] = mark
                return
        bucket = second
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + (kick + mark) % SLOTS
            self._slots[slot], mark = mark, self._slots[slot]
            bucket = self._other(bucket, mark)
            free = self._slot_of(bucket, 0)
            if free is not None:
                self._slots[free] = mark
                return
        raise FilterFull

    def __contains__(self, digest: int) -> bool:
        mark, first, second = self._places(digest)
        return self._slot_of(first, mark) is not None or self._slot_of(second, mark) is not None

    def remove(self, digest: int) -> None:
        """Forget one digest that the filter holds."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            slot = self._slot_of(bucket, mark)
            if slot is not None:
                self._slots[slot] = 0
                return
        raise KeyError(digest)
