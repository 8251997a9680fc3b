"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time.

Words are runs of anything but the space and the ASCII control blanks
(tab to carriage return); A-Z count as a-z. Each byte is looked up in a
random table and weighted by its position, so a prefix sum over the batch
gives the hash of every word without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Bytes hashed at a time, and texts whose words are held at a time.
BLOCK = 1 << 17
TEXTS_AT_ONCE = 64

_RNG = np.random.default_rng(20240229)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    size = max(BLOCK, 1 << (n - 1).bit_length())
    if size not in _powers:
        both = []
        for root in (_BASE, _INVERSE):
            column = np.full(size, root, np.uint64)
            column[0] = 1
            both.append(np.cumprod(column, dtype=np.uint64))
        _powers[size] = both[0], both[1]
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = int(bounds[0]) if len(texts) else 0
    size = (int(bounds[-1]) - first) if len(texts) else 0
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[first:first + size]
    bounds = bounds - first
    inside = ~_BLANK[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[bounds < size]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    ends_of_texts = bounds[bounds > 0] - 1
    closes[ends_of_texts] = inside[ends_of_texts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        part = raw[low:ends[to - 1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * powers[:len(part)], dtype=np.uint64, out=sums[1:])
        left, right = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[right] - sums[left]) * inverses[left]
        at = to
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none. The memory taken follows the
    longest texts, not the number of texts.
    """
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _sets_of_few(texts.slice(at, TEXTS_AT_ONCE), width)


def _sets_of_few(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    step = np.uint64(_BASE)
    rows = np.copy(words[:max(0, len(words) - width + 1)])
    for k in range(1, width):
        rows = mix(rows * step + words[k:k + len(rows)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(rows[a:b - width + 1])
        elif b > a:
            whole = words[a:a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * step + words[k:k + 1])
            yield mix(whole + np.uint64(b - a))
        else:
            yield words[:0]


def digest(values: np.ndarray) -> bytes:
    """A 128-bit identity of a sorted set."""
    return xxhash.xxh3_128_digest(np.ascontiguousarray(values).view(np.uint8).data)
