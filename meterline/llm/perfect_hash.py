"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui et al., 2009).

The `n` keys are hashed into about `n / 2` buckets. Each bucket stores a pilot: a seed that hashes
its keys to slots without collisions or, for a singleton bucket, the bitwise complement of the slot.
The keys map to exactly the slots `0` to `n - 1` at 16 bits per key, and a lookup reads one pilot.
"""

from itertools import count

import numpy as np

from meterline.llm.arrays import splitmix64

# Keys are random 128-bit values.
KEY_DTYPE = np.dtype([("high", ">u8"), ("low", ">u8")])
PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is also the index of its pilot."""
    return (splitmix64(keys["high"]) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Unknown keys map to arbitrary slots."""
    hashed_slots = splitmix64(
        splitmix64(keys["low"] ^ splitmix64(pilots)) ^ keys["high"]
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys. Buckets are batched by size, largest first."""
    num_keys = len(keys)
    if len(np.unique(keys.view("S16"))) < num_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    order = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets)[buckets[order]]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = order[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        seeds = count()
        while len(pending):
            pilot = np.array([next(seeds)])
            slots = compute_slots(keys[pending], pilot, num_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            (
                occupied[slots[collision_free]],
                pilots[buckets[pending[collision_free, 0]]],
            ) = (True, pilot)
            pending = pending[~collision_free]
    pilots[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
