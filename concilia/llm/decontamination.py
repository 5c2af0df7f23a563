"""Benchmark passages inside documents, found despite small edits.

A random walk over a text's words (at each step a random function of the word says whether to go on to the next one)
turns edit distance into Hamming distance: after an edit, the walks over two copies soon meet again.  Sampling a few
steps of the walk gives a hash that copies share with good chance; repeating it with other walks reaches the wanted
recall.  What a walk reads after some step depends only on where it stands then, so one pass per repetition covers the
windows of an item's size at every word of every document.  Windows that share a hash with an item are checked by
their exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import LETTERS, mix, word_hashes

#: Share of an item's words that may be inserted, deleted or replaced.
TOLERANCE = 0.2
RECALL = 0.99
#: Items with fewer words are too short to be told apart after edits; they are found where all their words stand in a row.
LEAST_WORDS = 8
#: Steps between the sampled steps of a walk.
GAPS = (2, 2, 3, 3)
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
GROWTH = 1.5
#: Walks per size class, the last for all larger ones: what RECALL takes, measured with TOLERANCE of the words edited.
#: In short items the walks sample the same words, so they fail together and more are needed than if they were independent.
WALKS = (96, 48, 32, 20)


class Walk(NamedTuple):
    """One repetition for the items of one size class: which windows it hashes how, and the items' own hashes."""

    first_step: int
    seed: int
    seen: list[np.ndarray]  # per sample: which slots of the hashes so far some item has
    hashes: np.ndarray  # sorted
    items: np.ndarray  # item of each hash
    offsets: np.ndarray  # word of the item at which its sampling starts


def _advance(words: np.ndarray, at: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Where the walks stand after ``step``: a random bit of each word, new at every step, moves them on."""
    factor = np.uint64((seed * 0x9E3779B97F4A7C15 + step * 0xC2B2AE3D27D4EB4F | 1) % 2**64)
    return at + ((words[at] * factor) >> np.uint64(63)).astype(np.int64)


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes >> np.uint64(64 - size.bit_length() + 1)


def _sample(words: np.ndarray, at: np.ndarray, seed: int, step: int, seen: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Walks on from ``at`` and hashes the sampled words.

    With ``seen``, walks whose hash so far belongs to no item stop.  Returns each walk's index, hash, and all hashes.
    """
    walks, hashes, trail = np.arange(len(at)), words[at], [words[at]]
    for k, gap in enumerate(GAPS):
        for _ in range(gap):
            at = _advance(words, at, seed, step)
            step += 1
        hashes = mix(hashes * np.uint64(3) + words[at])
        trail.append(hashes)
        if seen is not None:
            kept = seen[k + 1][_slots(hashes, len(seen[k + 1]))]
            walks, at, hashes = walks[kept], at[kept], hashes[kept]
    return walks, hashes, trail


def _size_class(n: int) -> int:
    """Sizes within a factor of GROWTH go together; the shortest have one class each, so that their walks spread over all words."""
    return int(math.log(n / LEAST_WORDS) / math.log(GROWTH)) or n - 2 * LEAST_WORDS


def plan_walks(items: list[np.ndarray]) -> list[Walk]:
    """The repetitions for all items, by size class."""
    size_class = [_size_class(len(x)) if len(x) >= LEAST_WORDS else None for x in items]
    out = []
    for c in sorted(set(size_class) - {None}):
        own = [i for i, k in enumerate(size_class) if k == c]
        least = min(len(items[i]) for i in own)
        room = sum(GAPS) + 1
        words = np.concatenate([np.concatenate((items[i], np.zeros(room + 2 * len(items[i]), np.uint64))) for i in own])
        starts = np.concatenate(([0], np.cumsum([3 * len(items[i]) + room for i in own])))[:-1]
        slots = 1 << max(12, (64 * len(own)).bit_length())
        for r in range(count := WALKS[min(max(c, 0), len(WALKS) - 1)]):
            # Steps at which about r / count of the item lies behind, so that the samples spread over it.
            first_step = int(r * max(0, 2 * least - sum(GAPS) - 4) / count)
            at = starts.copy()
            for step in range(first_step):
                at = _advance(words, at, r, step)
            _, hashes, trail = _sample(words, at, r, first_step, None)
            seen = [np.zeros(slots, bool) for _ in trail]
            for table, level in zip(seen, trail, strict=True):
                table[_slots(level, slots)] = True
            order = np.argsort(hashes)
            out.append(Walk(first_step, r, seen, hashes[order], np.array(own)[order], (at - starts)[order]))
    return out


def edit_distances(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Fewest word edits between ``item`` and any part of each window (one per row)."""
    n, m = windows.shape
    ramp = np.arange(m + 1)
    if not n:
        return np.zeros(0, dtype=np.int64)
    row = np.zeros((n, m + 1), dtype=np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, :-1] + (windows != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
    return row.min(axis=1)


def _matches(words: np.ndarray, bounds: np.ndarray, items: list[np.ndarray], walks: list[Walk]) -> list[tuple[int, int, int]]:
    """(text, item, fewest edits) of the items found in a block of texts."""
    padded = np.concatenate((words, np.zeros(sum(GAPS) + 1, np.uint64)))
    found = []
    for walk in walks:
        at = np.flatnonzero(walk.seen[0][_slots(words, len(walk.seen[0]))])
        kept, hashes, _ = _sample(padded, at, walk.seed, walk.first_step, walk.seen)
        low, high = (np.searchsorted(walk.hashes, hashes, side=side) for side in ("left", "right"))
        for shift in range(int((high - low).max(initial=0))):
            hit = low + shift < high
            k = low[hit] + shift
            found.append(np.stack([walk.items[k], at[kept[hit]], at[kept[hit]] - walk.offsets[k]], axis=1))
    out: dict[tuple[int, int], int] = {}
    if not found:
        return []
    places = np.concatenate(found)
    # Walks of several repetitions find the same window of the same item.
    places = places[np.unique((places[:, 0] << 42) + places[:, 2] + (1 << 40), return_index=True)[1]]
    text = np.searchsorted(bounds, places[:, 1], side="right") - 1
    for i in np.unique(places[:, 0]):
        item, own = items[i], places[:, 0] == i
        most = int(TOLERANCE * len(item))
        # The window has the item's size and, on both sides, as many words as edits can shift it by.
        columns = places[own, 2][:, None] + np.arange(-2 * most, len(item) + 2 * most)
        inside = (columns >= bounds[text[own]][:, None]) & (columns < bounds[text[own] + 1][:, None])
        windows = np.where(inside, padded[np.clip(columns, 0, len(words))], np.uint64(0))
        # Within the tolerance, at least this many words of the window must be words of the item.
        known = np.unique(item)
        alike = known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows
        likely = alike.sum(axis=1) >= len(item) - most
        for t, edits in zip(text[own][likely].tolist(), edit_distances(item, windows[likely]).tolist(), strict=True):
            if edits <= most:
                out[t, int(i)] = min(edits, out.get((t, int(i)), edits))
    return [(t, i, edits) for (t, i), edits in sorted(out.items())]


def _row_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size if len(out) else 0):
        out = mix(out * np.uint64(3) + words[k : len(words) - size + 1 + k])
    return out


def plan_short(items: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each size under LEAST_WORDS: the sorted hashes of the items that have it, and these items."""
    out = []
    for size in range(1, LEAST_WORDS):
        own = np.array([i for i, x in enumerate(items) if len(x) == size], dtype=np.int64)
        if len(own):
            hashes = np.concatenate([_row_hashes(items[i], size) for i in own])
            order = np.argsort(hashes)
            out.append((size, hashes[order], own[order]))
    return out


def _short_matches(words: np.ndarray, bounds: np.ndarray, short: list[tuple[int, np.ndarray, np.ndarray]]) -> list[tuple[int, int, int]]:
    """(text, item, 0) of the short items found in a block of texts."""
    found = set()
    for size, known, items in short:
        hashes = _row_hashes(words, size)
        at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + size <= bounds[text + 1]
        for t, h in set(zip(text[inside].tolist(), hashes[at[inside]].tolist(), strict=True)):
            low, high = (np.searchsorted(known, np.uint64(h), side=side) for side in ("left", "right"))
            found |= {(t, i, 0) for i in items[low:high].tolist()}
    return sorted(found)


def _search(docs: DataFrame, ids: list[int], items: list[np.ndarray]) -> DataFrame:
    walks, short = plan_walks(items), plan_short(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, _, words, bounds in word_hashes(batch.column("text"), LETTERS):
                got = _matches(words, bounds, items, walks) + _short_matches(words, bounds, short)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array([first + t for t, _, _ in got], pa.int64())), pa.array([ids[i] for _, i, _ in got], pa.int64()),
                     pa.array([len(items[i]) for _, i, _ in got], pa.int64()), pa.array([edits for _, _, edits in got], pa.int64())],
                    ["doc_id", "item_id", "item_words", "edits"])

    return map_batches(docs.select("doc_id", "text"), search, "doc_id long, item_id long, item_words long, edits long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the fewest word ``edits`` between them.

    Case and ASCII punctuation do not count.  An item is found where at most a fifth of its words differ; one of
    fewer than eight words, where it stands unchanged.  Null texts hold nothing; repeated rows give repeated results.
    A large benchmark is searched for in several passes of bounded size.
    """
    total = benchmark.count()
    passes = max(1, -(-total // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text").toArrow()
        items: dict[int, np.ndarray] = {}
        for first, last, words, bounds in word_hashes(part.column("text"), LETTERS):
            items |= {i: words[bounds[i - first] : bounds[i - first + 1]] for i in range(first, last)}
        kept = [i for i, words in items.items() if len(words)]
        found = _search(docs, [part.column("item_id")[i].as_py() for i in kept], [items[i] for i in kept])
        out = found if out is None else out.unionByName(found)
    return out


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return benchmark_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
