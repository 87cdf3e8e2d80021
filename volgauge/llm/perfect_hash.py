"""A minimal perfect hash of 64-bit keys using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Buckets hold two keys on average. Each bucket has a 32-bit pilot: either a seed that maps all its keys to free slots
or, for a single-key bucket, the bitwise complement of that key's slot.
"""

import numpy as np

from volgauge.llm.texts import splitmix64


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash integer keys to well-mixed fingerprints. The hash is bijective, so equal fingerprints imply equal keys."""
    return splitmix64(keys.astype(np.int64).view(np.uint64))


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and hence pilots, in a table of ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is the index of its pilot."""
    return (fingerprints % bucket_count(n_keys)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's pilot. An unknown key maps to the slot of some known key."""
    hashed_slots = (
        splitmix64(fingerprints + splitmix64(pilots.astype(np.uint64))) % n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct fingerprints onto slots 0 to ``len(fingerprints) - 1``, largest buckets first."""
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(fingerprints, n_keys)
    order = np.argsort(buckets)
    fingerprints = fingerprints[order]
    buckets = buckets[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(n_keys), np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(initial=1), 1, -1):
        members = fingerprints[sizes == size].reshape(-1, size)
        pending = buckets[sizes == size][::size]
        while len(pending):
            pilots[pending] += 1
            slots = compute_slots(members, pilots[pending, None], n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            members = members[~placed]
            pending = pending[~placed]
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
