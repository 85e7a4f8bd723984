"""Words and shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

The functions run inside tasks on Arrow columns. A text column is a run of UTF-8 bytes with
offsets, so words of thousands of texts are found and hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Each byte of a block takes some 50 bytes of arrays while it is in work, which a Python worker then keeps.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES[LOWER]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into runs of whole texts of about `limit` bytes.

    Yields the first row, the offsets of the run's texts and their bytes. A longer text is a run of
    its own.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, at[first:last + 1] - at[first], data[at[first]:at[last]]
        first = last


def words(offsets: np.ndarray, data: np.ndarray, codes: np.ndarray = LOWER_CODES,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, text number and hash of each word, in order.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z. Words never span texts.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~SPACE[data]
    first = inside[:n].copy()
    first[1:] &= ~inside[:n - 1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    first[cuts] = inside[cuts]
    last = inside[:n] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1, hashes


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, with the text each belongs to, in order.

    A text with fewer words, but at least one, gives one shingle of all its words.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.zeros(n, bool)
    if n >= size:
        whole[:n - size + 1] = owner[:n - size + 1] == owner[size - 1:]
    out = np.zeros(n, np.uint64)
    weights = BYTE_CODES[:size] | np.uint64(1)
    for k in range(min(size, n)):
        out[:n - k] = out[:n - k] * weights[k] + (hashes[k:] ^ (hashes[k:] >> np.uint64(29)))
    first = np.ones(n, bool)
    first[1:] = owner[1:] != owner[:-1]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, n))
    short = starts[lengths < size]
    for at, length in zip(short, lengths[lengths < size]):
        value = np.uint64(length)
        for h in hashes[at:at + length].tolist():
            value = np.uint64((int(value) * _BASE + h) & 0xFFFFFFFFFFFFFFFF)
        out[at] = value
        whole[at] = True
    keep = np.flatnonzero(whole)
    return mix(out[keep]), owner[keep]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; empty for a text without words."""
    for _, offsets, data in blocks(texts):
        _, _, owner, hashes = words(offsets, data)
        grams, owner = shingles(hashes, owner, size)
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            yield distinct(grams[ends[i]:ends[i + 1]])
