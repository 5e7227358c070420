"""A cuckoo filter over 64-bit hashes (Fan et al., 2014): a compact set that supports deletion.

It stores a 16-bit fingerprint (tag) of each hash in one of two buckets. There are no false
negatives, and the false positive rate is about 1 in 10,000.
"""

import numpy as np

from cratehouse.llm.arrays import mix64

SLOTS_PER_BUCKET = 4

_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost tags and must be rebuilt."""


class CuckooFilter:
    def __init__(self, content: bytes):
        self._tags = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with capacity for at least 50% more."""
        bucket_count = 1 << (3 * len(hashes) // (2 * SLOTS_PER_BUCKET)).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * bucket_count))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                bucket_count *= 2

    def __bytes__(self) -> bytes:
        return self._tags.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._tags)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        tags, buckets = self._locate(hashes)
        candidate_tags = np.hstack(
            [self._tags[buckets], self._tags[self._other(buckets, tags)]]
        )
        return (candidate_tags == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes, one tag per bucket per round. Evicted tags move to their alternate bucket."""
        tags, buckets = self._locate(hashes)
        if len(self) + len(tags) > self._tags.size:
            raise FilterFullError
        for eviction in range(_MAX_EVICTIONS):
            if not len(tags):
                return
            targets, tag_idx = np.unique(buckets, return_index=True)
            is_free = self._tags[targets] == 0
            victims = (
                mix64(targets * _MAX_EVICTIONS + eviction).view(np.int64)
                % SLOTS_PER_BUCKET
            )
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victims)
            self._tags[targets, slots], tags[tag_idx] = (
                tags[tag_idx],
                self._tags[targets, slots],
            )
            buckets[tag_idx] = self._other(targets, tags[tag_idx])
            tags, buckets = tags[tags != 0], buckets[tags != 0]
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other could remove a colliding tag."""
        tags, buckets = self._locate(hashes)
        for tag, *bucket_pair in zip(tags, buckets, self._other(buckets, tags)):
            pair_idx, slot = np.argwhere(self._tags[bucket_pair] == tag)[0]
            self._tags[bucket_pair[pair_idx], slot] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed_hashes = mix64(hashes)
        tags = np.maximum(mixed_hashes >> 48, 1).astype(np.uint16)
        return tags, mixed_hashes.view(np.int64) & len(self._tags) - 1

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(tags).view(np.int64) & len(self._tags) - 1)
