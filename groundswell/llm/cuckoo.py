"""A cuckoo filter over 64-bit digests (Fan et al., "Cuckoo filter: practically better than Bloom")."""

from __future__ import annotations

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate membership filter that supports deletion and uses two bytes per slot.

    A digest's 16-bit fingerprint is stored in one of two four-slot buckets. There are no false
    negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, digests: Collection[int], capacity: int = 0) -> CuckooFilter:
        """Build a filter with at least ``capacity`` slots from the given distinct digests."""
        num_buckets = (
            1 << (max(capacity - 1, len(digests)) // _SLOTS_PER_BUCKET).bit_length()
        )
        while not all(
            map(
                (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))).add,
                digests,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    @property
    def capacity(self) -> int:
        """The number of slots."""
        return len(self._slots)

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, bucket = self._place(digest)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, digest: int) -> bool:
        """Insert a digest. Return False on overflow: a fingerprint was lost and the filter must be rebuilt."""
        fingerprint, bucket = self._place(digest)
        for kick in range(_MAX_KICKS):
            if (
                free_slot := self._find(0, bucket, self._other(bucket, fingerprint))
            ) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: int) -> None:
        """Delete a previously added digest."""
        fingerprint, bucket = self._place(digest)
        if (
            slot := self._find(fingerprint, bucket, self._other(bucket, fingerprint))
        ) is None:
            raise KeyError(digest)
        self._slots[slot] = 0

    def _place(self, digest: int) -> tuple[int, int]:
        return (digest >> 48) & 0xFFFF or 1, digest & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995 >> 8) & self._mask

    def _find(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            bucket_slots = self._slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if fingerprint in bucket_slots:
                return bucket * _SLOTS_PER_BUCKET + bucket_slots.index(fingerprint)
        return None
