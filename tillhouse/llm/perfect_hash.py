"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key is represented by two independent 64-bit hashes. The first selects a bucket of about two keys. The second is
rehashed with the bucket's *pilot*, a seed chosen to map all of the bucket's keys to free slots, so `n` keys occupy
exactly the slots 0 to `n - 1`.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64, start_offsets

PILOT = np.dtype("<i4")
_MAX_PILOT = 100_000


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(bucket_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    return (mix64(bucket_hashes) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(
    slot_hashes: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot from its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    hashed_slots = mix64(
        slot_hashes + GOLDEN_GAMMA * pilots.astype(np.uint64)
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. Large buckets go first, while most slots are free; singletons fill the rest."""
    num_keys = len(bucket_hashes)
    buckets = compute_buckets(bucket_hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    by_bucket = slot_hashes[np.argsort(buckets, kind="stable")]
    starts = start_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(num_keys, bool)
    slot_owners = np.zeros(num_keys, np.int64)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            if pilots[pending[0]] > _MAX_PILOT:
                raise ValueError("Two keys have the same hashes")
            slots = compute_slots(
                by_bucket[starts[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            # When keys collide, only one owns the slot. A bucket is placed if all its keys own an unoccupied slot.
            key_ids = np.arange(slots.size).reshape(slots.shape)
            slot_owners[slots] = key_ids
            placed = ((slot_owners[slots] == key_ids) & ~occupied[slots]).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
