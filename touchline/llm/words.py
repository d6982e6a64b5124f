"""64-bit hashes of words and of word windows, computed on Arrow string buffers.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. The hashes depend on
the word's bytes alone, so they agree between tasks, runs and machines. Work is done
piece by piece: a piece ends at white space and holds about ``PIECE_BYTES``, so a text of
any length needs a bounded amount of extra memory (8 bytes per word are returned).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _inverse(odd: int) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown when needed."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grow = np.full(max(n, 1024), self.base)
            grow[0] = 1
            self.up = np.cumprod(grow, dtype=np.uint64)
            grow[1:] = _inverse(self.base)
            self.down = np.cumprod(grow, dtype=np.uint64)
        return self.up, self.down


_BYTE_POWERS = Powers(_BASE)
_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def text_buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of text (at least one row)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1 if len(part) else 0)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(part)]):
            yield batch.slice(start, end - start)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that end just after white space (or at the end of the data)."""
    start, total = 0, len(data)
    while start < total:
        end = start + PIECE_BYTES
        while end < total:
            found = np.flatnonzero(_SPACES[data[end : end + PIECE_BYTES]])
            if len(found):
                end += int(found[0]) + 1
                break
            end += PIECE_BYTES
        end = min(end, total)
        yield start, end
        start = end


def word_hashes(column, lower: bool = False, spans: bool = False):
    """Hashes of all words of a string column, in order, and each text's first word.

    Returns ``(hashes, first)``: text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.
    ``lower`` treats A-Z as a-z. With ``spans`` the words' first and end byte in the
    column's data come as two more arrays.
    """
    data, offsets = text_buffers(column)
    values = _LOWER_VALUES if lower else _VALUES
    hashes, begins, ends = [], [], []
    for a, b in _pieces(data):
        piece = data[a:b]
        cut = np.ones(b - a + 1, dtype=bool)  # cut[i]: no word goes on from byte i - 1 to i
        cut[1:-1] = _SPACES[piece[:-1]]
        inner = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        cut[inner] = True
        solid = ~_SPACES[piece]
        begin = np.flatnonzero(solid & cut[:-1])
        cut[1:-1] |= _SPACES[piece[1:]]
        end = np.flatnonzero(solid & cut[1:]) + 1
        up, down = _BYTE_POWERS.upto(b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[: b - a], out=sums[1:])
        hashes.append(mix64((sums[end] - sums[begin]) * down[begin]))
        begins.append(begin + a)
        if spans:
            ends.append(end + a)
    begins = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    first = np.searchsorted(begins, offsets)
    if spans:
        return hashes, first, begins, np.concatenate(ends) if ends else np.zeros(0, np.int64)
    return hashes, first


def window_hashes(words: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Hash of each k consecutive words (``len(words) - k + 1`` of them, at least none)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = np.uint64((0xD6E8FEB86659FD93 * (2 * seed + 1)) % (1 << 64) | 1)
    out = words[k - 1 :].copy()
    for j in range(k - 2, -1, -1):
        out *= base
        out += words[j : j + n]
    return mix64(out)


def window_counts(first: np.ndarray, k: int) -> np.ndarray:
    """Number of k-word windows in each text."""
    return np.maximum(np.diff(first) - k + 1, 0)


def window_starts(first: np.ndarray, k: int) -> np.ndarray:
    """Positions, among all words of the column, at which a window lies within one text."""
    counts = window_counts(first, k)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)
