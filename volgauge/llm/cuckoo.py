"""A cuckoo filter (Fan et al., 2014) over 64-bit digests, and a wrapper that stores the keys needed to resize it."""

from array import array
from collections.abc import Collection
from dataclasses import dataclass, field

_BUCKET_SLOTS = 4
_MAX_EVICTIONS = 250
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two candidate buckets. The false positive rate is about 1 in 8,000."""

    def __init__(self, data: bytes) -> None:
        self._slots = array("H", data)
        self.buckets = len(self._slots) // _BUCKET_SLOTS

    @classmethod
    def holding(
        cls, digests: Collection[int], bucket_count: int = 64
    ) -> "CuckooFilter":
        """Build a filter from ``digests``, doubling ``bucket_count`` (a power of two) until they all fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * _BUCKET_SLOTS * bucket_count))
            if all(map(cuckoo_filter.insert, digests)):
                return cuckoo_filter
            bucket_count *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._place(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in buckets)

    def insert(self, digest: int) -> bool:
        """Insert a digest. Return False on overflow: a fingerprint was dropped and the filter must be rebuilt."""
        fingerprint, (primary_bucket, bucket) = self._place(digest)
        if self._replace(primary_bucket, _EMPTY_SLOT, fingerprint):
            return True
        for eviction in range(_MAX_EVICTIONS):
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = bucket * _BUCKET_SLOTS + (fingerprint + eviction) % _BUCKET_SLOTS
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._alternative(bucket, fingerprint)
        return False

    def delete(self, digest: int) -> bool:
        """Remove a previously inserted digest. Deleting an absent one could remove another digest's fingerprint."""
        fingerprint, buckets = self._place(digest)
        return any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        )

    def _place(self, digest: int) -> tuple[int, tuple[int, int]]:
        fingerprint = digest & 0xFFFF or 1
        bucket = (digest >> 16) % self.buckets
        return fingerprint, (bucket, self._alternative(bucket, fingerprint))

    def _alternative(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) % self.buckets

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * _BUCKET_SLOTS : (bucket + 1) * _BUCKET_SLOTS]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old not in fingerprints:
            return False
        self._slots[bucket * _BUCKET_SLOTS + fingerprints.index(old)] = new
        return True


@dataclass
class RefCountedFilter:
    """A cuckoo filter with per-digest reference counts (``rows``) and duplicate candidates (``hits``)."""

    filter: CuckooFilter = field(default_factory=lambda: CuckooFilter.holding(()))
    rows: dict[int, int] = field(default_factory=dict)
    hits: set[int] = field(default_factory=set)

    def insert(self, digest: int, row_count: int) -> None:
        """Add rows for a digest. A filter miss guarantees the first row is new; any additional row counts as a hit."""
        is_hit = digest in self.filter
        if is_hit or row_count > 1:
            self.hits.add(digest)
        if is_hit and digest in self.rows:
            self.rows[digest] += row_count
            return
        self.rows[digest] = row_count
        if not self.filter.insert(digest):
            self.filter = CuckooFilter.holding(self.rows, 2 * self.filter.buckets)

    def delete(self, digest: int, row_count: int) -> None:
        """Decrement a digest's reference count by ``row_count``, removing its fingerprint when it reaches zero."""
        self.rows[digest] -= row_count
        if not self.rows[digest]:
            del self.rows[digest]
            self.hits.discard(digest)
            self.filter.delete(digest)
