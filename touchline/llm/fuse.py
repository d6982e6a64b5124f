"""Static binary-fuse filters: sets of 64-bit keys in about 18 bits a key.

After Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022).
Every key owns three slots in neighbouring segments, and the xor of the three equals the
key's 16-bit fingerprint. A key that was put in is always found; another key is found
by mistake about once in 65,536 times.
"""

import math

import numpy as np

from touchline.llm.words import mix64


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int):
    h = mix64(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    span, low = np.uint64(segment * segments), np.uint64(segment - 1)
    a = ((h >> np.uint64(32)) * span) >> np.uint64(32)
    b = (a + np.uint64(segment)) ^ ((h >> np.uint64(18)) & low)
    c = (a + np.uint64(2 * segment)) ^ (h & low)
    print_ = (mix64(h) & np.uint64(0xFFFF)).astype(np.uint16)
    return np.stack([a, b, c]).astype(np.int64), print_


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Seed, segment length, number of segments and fingerprints for a set of keys."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 8
        slots, prints = _slots(keys, seed, segment, segments)
        table = _solve(slots, prints, segment * (segments + 2))
        if table is not None:
            return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed gives a solvable filter")


def _solve(slots: np.ndarray, prints: np.ndarray, size: int) -> np.ndarray | None:
    """Peel keys that are alone in a slot, wave by wave, then fill the slots backwards."""
    count = np.bincount(slots.ravel(), minlength=size)
    owners = np.zeros(size, dtype=np.int64)  # sum of the indices of the keys in a slot
    for row in slots:
        np.add.at(owners, row, np.arange(slots.shape[1]))
    waves, left = [], slots.shape[1]
    alone = np.flatnonzero(count == 1)
    while len(alone):
        keys, at = np.unique(owners[alone], return_index=True)
        waves.append((keys, alone[at]))
        left -= len(keys)
        touched = slots[:, keys]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.subtract.at(owners, row, keys)
        alone = np.unique(touched)
        alone = alone[count[alone] == 1]
    if left:
        return None
    table = np.zeros(size, dtype=np.uint16)
    for keys, own in reversed(waves):
        table[own] = 0
        table[own] = prints[keys] ^ table[slots[0, keys]] ^ table[slots[1, keys]] ^ table[slots[2, keys]]
    return table


def contains(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """Whether each key may be in the set (never false for a key that is)."""
    table = np.frombuffer(table, dtype=np.uint16)
    slots, prints = _slots(keys.astype(np.uint64), seed, segment, segments)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
