"""One shard of a cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set of 64-bit hashes with deletion and a false positive rate of about 1 in 10,000.

    Each hash is stored as a 16-bit tag in one of two buckets. Either bucket index can be derived from
    the other and the tag. Zero marks an empty slot.
    """

    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).add(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, buckets = self._locate(hashes)
        slots = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, tags)]]
        )
        return (slots == tags[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False if the filter overflowed and must be rebuilt."""
        rng = np.random.default_rng(0)
        tags, buckets = self._locate(hashes)
        for _ in range(_MAX_KICKS):
            pending = self._replace(buckets, tags, np.zeros_like(tags), tags)
            if not pending.any():
                return True
            tags, buckets = tags[pending], self._other(buckets, tags)[pending]
            # Swap one pending tag into each full bucket; the evicted tag is retried in the next iteration.
            full_buckets, swap_indices = np.unique(buckets, return_index=True)
            slots = full_buckets, rng.integers(
                _SLOTS_PER_BUCKET, size=len(full_buckets)
            )
            tags[swap_indices], self._buckets[slots] = (
                self._buckets[slots],
                tags[swap_indices],
            )
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes."""
        tags, buckets = self._locate(hashes)
        if self._replace(buckets, tags, tags, np.zeros_like(tags)).any():
            raise KeyError("only an inserted hash can be removed")

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 40) % 0xFFFF + 1, hashes & (len(self._buckets) - 1)

    def _other(self, bucket, tag):
        return (bucket ^ (tag * 0x5BD1E995 >> 8)) & (len(self._buckets) - 1)

    def _replace(
        self, buckets: np.ndarray, tags: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` entry with ``new`` in each tag's bucket pair. Return a mask of unmatched tags."""
        pending = np.ones(len(tags), bool)
        for candidate_buckets in (buckets, self._other(buckets, tags)):
            for slots in self._buckets.T:
                matches = np.flatnonzero(pending & (slots[candidate_buckets] == old))
                selected = matches[
                    np.unique(candidate_buckets[matches], return_index=True)[1]
                ]
                slots[candidate_buckets[selected]], pending[selected] = (
                    new[selected],
                    False,
                )
        return pending
