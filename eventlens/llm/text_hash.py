"""Vectorised hashing of words and word shingles for Arrow text columns.

Words are runs of anything but ASCII blanks (space and 0x09-0x0D) with the
letters A-Z lower-cased.  Texts are hashed as UTF-8 bytes with NumPy, a few
million bytes at a time, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go; a longer text is a piece of its own.
PIECE_BYTES = 2 << 20

#: Odd multiplier of the rolling word hash (modulo 2**64) and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit value per byte, the digits of the word hash.
_DIGITS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept for one piece size."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= PIECE_BYTES:
            if len(cls.up) <= n:
                cls.up, cls.down = _powers(_BASE, PIECE_BYTES), _powers(_INVERSE, PIECE_BYTES)
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(_INVERSE, n)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into pieces of whole texts.

    Yields the index of the first row, the bytes of the piece and the offsets
    of its texts in them (one more than texts).  Nulls count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, side="right")) - 1)
        yield start, raw[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start]
        start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a piece, the word range of every text, and where words start and end.

    Word ``j`` of text ``i`` is element ``ranges[i] + j``.
    """
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = _BLANK[data]
    cut = blank[1:] != blank[:-1]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = np.unique(inner[~blank[inner] & ~blank[inner + 1]])  # two texts meet without a blank
    edges = np.flatnonzero(cut)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_DIGITS[_LOWER[data]] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, ranges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words, sorted within each text, and the range of each text.

    A text of fewer words has its whole sequence as the one shingle; a text
    without words has none.
    """
    counts = np.diff(ranges)
    rolled = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(_BASE) + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    full = counts >= width
    sizes = np.where(full, counts - width + 1, counts > 0)
    stops = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(stops[-1], dtype=np.uint64)
    for i in np.flatnonzero(counts):
        part = out[stops[i]:stops[i + 1]]
        if full[i]:
            part[:] = rolled[ranges[i]:ranges[i] + len(part)]
            part.sort()
        else:
            value = int(counts[i])
            for h in hashes[ranges[i]:ranges[i + 1]].tolist():
                value = (value * _BASE + h) & 0xFFFFFFFFFFFFFFFF
            part[0] = mix(np.array([value], dtype=np.uint64))[0]
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[stops[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[stops]


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with the letters A-Z in lower case."""
    return _LOWER[data]
