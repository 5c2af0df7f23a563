"""Word and shingle hashes of whole texts, computed over Arrow batches with NumPy.

A text is lower-cased in A-Z and cut into words at ASCII white space.  Every word gets a 64-bit hash of its
bytes, every run of ``width`` words a 64-bit hash of its words.  Texts are worked on in blocks of a few
megabytes, so memory does not grow with the batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: What each byte counts as: A-Z in lower case; for LETTERS, ASCII punctuation also separates words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the life of the Python worker."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text starts (n + 1 offsets); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    body = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and data.size else np.zeros(0, np.uint8)
    return body, offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of up to ``limit`` bytes together (a longer text comes alone)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def word_bounds(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; no word crosses from one text to the next."""
    inside = ~_SPACE[body]
    edge = np.zeros(len(body) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(body) else inside
    after = np.concatenate((inside[1:], [False])) if len(body) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end) of ``body``."""
    sums = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum((body.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(body)), out=sums[1:])
    inverse = powers(_BASE_INVERSE, len(body) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array | pa.ChunkedArray, table: np.ndarray = LOWER) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: first text, last text + 1, hashes of all its words, first word of each text (+ end)."""
    body, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = table[body[offsets[first] : offsets[last]]]
        starts, ends = word_bounds(part, own)
        yield first, last, span_hashes(part, starts, ends), np.searchsorted(starts, own)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and each text's first run (+ end).

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.concatenate(([0], np.cumsum(runs)))
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    factors = powers(0xD6E8FEB86659FD93, width + 1)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * factors[k + 1] if len(total) else total
    out = np.empty(firsts[-1], dtype=np.uint64)
    long = counts >= width
    at = np.arange(firsts[-1]) - np.repeat(firsts[:-1], runs) + np.repeat(bounds[:-1], runs)
    whole = np.repeat(long, runs)
    out[whole] = total[at[whole]]
    for i in np.flatnonzero(~long & (counts > 0)):
        own = words[bounds[i] : bounds[i + 1]]
        out[firsts[i]] = np.sum(own * factors[1 : len(own) + 1], dtype=np.uint64) + np.uint64(len(own))
    return mix(out), firsts


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and each text's first one (+ end)."""
    values = values.copy()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]
