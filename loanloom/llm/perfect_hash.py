"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., 2009).

Keys are hashed into buckets with an average size of two. Each bucket stores one displacement: the
seed that maps all its keys to free slots or, for a single-key bucket, the slot itself encoded as a
negative number.
"""

from __future__ import annotations

import numpy as np

DISPLACEMENT_DTYPE = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer. It is bijective, so distinct keys never share a fingerprint."""
    mixed = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def bucket_count(size: int) -> int:
    return size // 2 + 1


def compute_buckets(fingerprints: np.ndarray, size: int) -> np.ndarray:
    return (fingerprints % np.uint64(bucket_count(size))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given the displacement of its bucket."""
    hashed = compute_fingerprints(
        fingerprints ^ compute_fingerprints(displacements)
    ) % np.uint64(size)
    return np.where(displacements < 0, ~displacements, hashed.astype(np.int64))


def build_displacements(fingerprints: np.ndarray) -> np.ndarray:
    """Find displacements that map ``n`` distinct fingerprints one-to-one onto slots ``0..n-1``."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(fingerprints, size)
    bucket_sizes = np.bincount(buckets)[buckets]
    displacements = np.zeros(bucket_count(size), DISPLACEMENT_DTYPE)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pending_buckets = buckets[pending]
            slots = compute_slots(
                fingerprints[pending], displacements[pending_buckets], size
            )
            colliding_buckets = np.unique(
                pending_buckets[occupied[slots] | (np.bincount(slots)[slots] > 1)]
            )
            needs_retry = np.isin(pending_buckets, colliding_buckets)
            occupied[slots[~needs_retry]] = True
            displacements[colliding_buckets] += 1
            pending = pending[needs_retry]
    displacements[np.sort(buckets[bucket_sizes == 1])] = ~np.flatnonzero(~occupied)
    return displacements
