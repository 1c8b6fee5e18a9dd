"""A cuckoo filter for digests, and a per-shard text index built on top of it.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom".
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 100
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two candidate buckets.

    ``rows`` is the number of buckets and must be a power of two.
    """

    def __init__(self, rows: int) -> None:
        self.rows: list[list[int]] = [[] for _ in range(rows)]

    def _other_row(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 32)) % len(self.rows)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2])
        bucket = int.from_bytes(digest[2:8]) % len(self.rows)
        return fingerprint, bucket, self._other_row(bucket, fingerprint)

    def __contains__(self, digest: bytes) -> bool:
        """Test membership, with no false negatives and about 1 in 8,000 false positives."""
        fingerprint, primary, alternate = self._places(digest)
        return fingerprint in self.rows[primary] or fingerprint in self.rows[alternate]

    def add(self, digest: bytes) -> bool:
        """Add a digest, returning False on overflow.

        An overflow loses a fingerprint, so the caller must then rebuild the filter.
        """
        fingerprint, primary, alternate = self._places(digest)
        bucket = primary if len(self.rows[primary]) < _SLOTS_PER_BUCKET else alternate
        for kick in range(_MAX_KICKS):
            slots = self.rows[bucket]
            if len(slots) < _SLOTS_PER_BUCKET:
                slots.append(fingerprint)
                return True
            victim = (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, slots[victim] = slots[victim], fingerprint
            bucket = self._other_row(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        fingerprint, primary, alternate = self._places(digest)
        self.rows[primary if fingerprint in self.rows[primary] else alternate].remove(
            fingerprint
        )


@dataclass(eq=False)
class TextIndexEntry:
    """An indexed text. ``holders`` stores caller-defined records for the rows with this text."""

    digest: bytes
    content: bytes
    holders: list = field(default_factory=list)


class TextIndex:
    """A coarsely bucketed text index whose cuckoo filter avoids a scan for nearly all new texts."""

    def __init__(self, rows: int = 16) -> None:
        self.filter = CuckooFilter(rows)
        self._buckets: dict[int, list[TextIndexEntry]] = defaultdict(list)

    def __iter__(self) -> Iterator[TextIndexEntry]:
        return chain.from_iterable(self._buckets.values())

    def _hits(self, digest: bytes) -> list[TextIndexEntry]:
        if digest not in self.filter:
            return []
        return [entry for entry in self._buckets[digest[-1]] if entry.digest == digest]

    def find(self, digest: bytes, content: bytes) -> TextIndexEntry | None:
        """Return the matching entry or None, comparing content to rule out hash collisions."""
        return next(
            (entry for entry in self._hits(digest) if entry.content == content), None
        )

    def insert(self, digest: bytes, content: bytes) -> TextIndexEntry:
        """Insert a text that is not yet indexed. Check with :meth:`find` first."""
        is_new_digest = not self._hits(digest)
        self._buckets[digest[-1]].append(entry := TextIndexEntry(digest, content))
        if is_new_digest and not self.filter.add(digest):
            self._grow()
        return entry

    def delete(self, entry: TextIndexEntry) -> None:
        """Remove an existing entry."""
        self._buckets[entry.digest[-1]].remove(entry)
        if not self._hits(entry.digest):
            self.filter.remove(entry.digest)

    def _grow(self) -> None:
        """Build a larger filter from the stored digests, since fingerprints can't be rehashed."""
        digests = dict.fromkeys(entry.digest for entry in self)
        while True:
            self.filter = CuckooFilter(2 * len(self.filter.rows))
            if all(map(self.filter.add, digests)):
                return
