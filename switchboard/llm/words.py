"""Word hashes of whole Arrow text batches, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashing works on the UTF-8 bytes of
a batch at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20  # text handled at a time; a longer document is a block of its own

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class Words:
    """Words of documents ``first`` to ``first + len(bounds) - 1`` of a batch.

    ``hashes[bounds[i]:bounds[i + 1]]`` are those of the i-th document of the
    block; ``begins`` and ``ends`` are the places of each word's first and last
    byte in ``data``, ``starts`` those of each document's first byte.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's start; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def words(texts: pa.Array) -> Iterator[Words]:
    """Blocks of whole documents with the hashes of their words, in order."""
    if not len(texts):
        return
    data, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, "right")) - 1)
        yield _block(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first], first)
        first = last


def _block(data: np.ndarray, starts: np.ndarray, first: int) -> Words:
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    begins, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    if not len(begins):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), begins, ends, starts, data)
    lengths = ends - begins + 1
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    weight = _PLACE[place & 4095]
    if lengths.max() > 4096:
        weight = weight * (2 * (place >> 12) + 1).astype(np.uint64)
    hashes = mix(np.add.reduceat(_BYTE[data[inside]] * weight, offsets) + lengths.astype(np.uint64))
    return Words(first, hashes, np.searchsorted(begins, starts), begins, ends, starts, data)


def shingles(block: Words, size: int) -> list[np.ndarray]:
    """Each document's sorted distinct hashes of ``size`` consecutive words.

    A shorter text has one shingle, its whole sequence; one without words none.
    """
    h, bounds = block.hashes, block.bounds
    runs = h.copy()
    for k in range(1, size):
        runs[: len(h) - k] = mix(runs[: len(h) - k] * np.uint64(0x9E3779B97F4A7C15) + h[k:])
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= size:
            sets.append(np.unique(runs[lo : hi - size + 1]))
        elif hi > lo:
            whole = h[lo : lo + 1].copy()
            for x in h[lo + 1 : hi]:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + x)
            sets.append(mix(whole + np.uint64(hi - lo)))
        else:
            sets.append(h[:0])
    return sets
