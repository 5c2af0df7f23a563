"""Exact removal of long byte strings that occur more than once anywhere in a corpus.

Which suffixes share a long prefix is decided by induction from a sample, as in suffix sorting by induction: each
window of LENGTH bytes is named after the smallest hash of the shorter strings inside it.  Neighbouring windows share
names, so a text becomes a short sequence of named stretches, and equal windows always get equal names.  Spark sorts
the stretches of all texts by name, on disk where needed.  A stretch whose whole content recurs settles all its
windows at once; a name seen once settles them too.  Only where equal names meet different content, at the edges of
repeats, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import BLOCK_BYTES, blocks, mix, powers, text_bytes
from concilia.session import stored

LENGTH = 200
#: Bytes of the strings that name a window: longer ones meet by chance less often, shorter ones make longer stretches.
NAME_BYTES = 64
#: Stretches whose windows are compared in one task, on average.
STRETCHES_PER_TASK = 20_000
_BASE = 0x9E3779B97F4A7C15


class Rolling:
    """Hashes of any byte range of ``body``, from one pass over it."""

    def __init__(self, body: np.ndarray):
        self.sums = np.zeros(len(body) + 1, dtype=np.uint64)
        np.cumsum((body.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(body)), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 1 << 64), len(body) + 1)

    def all(self, size: int) -> np.ndarray:
        """Of every range of ``size`` bytes, by its start."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each run of ``size`` values, by its start."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(hashes, again) if len(again) else np.zeros(len(hashes), bool)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Named stretches of windows of each text; a null name marks windows that recur within their own text."""
    for batch in batches:
        body, offsets = text_bytes(batch.column("text"))
        keys = np.asarray(batch.column("text_key"))
        for a, b in blocks(offsets):
            own = offsets[a : b + 1] - offsets[a]
            part = body[offsets[a] : offsets[b]]
            if len(part) < LENGTH:
                continue
            rolling = Rolling(part)
            windows, names = rolling.all(LENGTH), sliding_minimum(rolling.all(NAME_BYTES), LENGTH - NAME_BYTES + 1)
            new = np.ones(len(names), dtype=bool)
            new[1:] = names[1:] != names[:-1]
            inside = np.zeros(len(names) + 1, dtype=np.int32)
            long = np.flatnonzero(np.diff(own) >= LENGTH)
            inside[own[long]] += 1
            inside[own[long + 1] - LENGTH + 1] -= 1
            inside = np.cumsum(inside[:-1]) > 0
            new[own[long]] = True
            starts = np.flatnonzero(new & inside)
            ends = np.concatenate((starts[1:], [len(names)])) if len(starts) else starts
            text = np.searchsorted(own, starts, side="right") - 1
            counts = np.minimum(ends, own[text + 1] - LENGTH + 1) - starts
            found = [(names[starts].view(np.int64), np.ones(len(starts), bool), rolling.ranges(starts, starts + counts + LENGTH - 1).view(np.int64), text, starts, counts)]
            for t in long:
                first, count = _runs(repeated(windows[own[t] : own[t + 1] - LENGTH + 1]))
                if len(first):
                    zeros = np.zeros(len(first), np.int64)
                    found.append((zeros, zeros.astype(bool), zeros, zeros + t, first + own[t], count))
            name, named, content, text, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(name, mask=~named), pa.array(content), pa.array(keys[a + text]), pa.array(np.diff(own)[text].astype(np.int64)),
                 pa.array((first - own[text]).astype(np.int64)), pa.array(count.astype(np.int64))],
                ["name", "content", "text_key", "n_bytes", "first", "windows"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each open stretch of a text."""
    for batch in batches:
        rows = []
        for key, text, stretches in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "stretches")), strict=True):
            raw = text.encode()
            rows += [(s["name"], key, len(raw), s["first"], s["windows"], raw[s["first"] : s["first"] + s["windows"] + LENGTH - 1]) for s in stretches]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:5]], pa.array(columns[5], pa.binary())],
                                         ["name", "text_key", "n_bytes", "first", "windows", "bytes"])


def _window_hashes(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of stretches: first one, last one + 1, hashes of all their windows, and each window's place in its stretch."""
    joined = b"".join(batch.column("bytes").to_pylist())
    sizes = np.asarray(batch.column("windows"))
    starts = np.concatenate(([0], np.cumsum(sizes + LENGTH - 1)))
    for a, b in blocks(starts, BLOCK_BYTES):
        all_windows = Rolling(np.frombuffer(joined, np.uint8)[starts[a] : starts[b]]).all(LENGTH)
        place = np.arange(sizes[a:b].sum()) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        yield a, b, all_windows[np.repeat(starts[a:b] - starts[a], sizes[a:b]) + place], place


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the open stretches as a row of its own."""
    for batch in _contexts(batches):
        sizes = np.asarray(batch.column("windows"))
        for a, b, hashes, place in _window_hashes(batch):
            own = np.repeat(np.arange(a, b), sizes[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("text_key").take(pa.array(own)), batch.column("n_bytes").take(pa.array(own)),
                 pa.array(np.asarray(batch.column("first"))[own] + place), pa.array(np.ones(len(own), np.int64))],
                ["window", "text_key", "n_bytes", "first", "windows"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the single windows of all open stretches of this task's names."""
    places, hashes, counts = [], [], []
    for batch in batches:
        places.append(np.stack([np.asarray(batch.column(c)) for c in ("text_key", "n_bytes", "first")], axis=1))
        hashes += [own for _, _, own, _ in _window_hashes(batch)]
        counts.append(np.asarray(batch.column("windows")))
    if not places:
        return
    places, hashes, counts = np.concatenate(places), np.concatenate(hashes), np.concatenate(counts)
    ends = np.cumsum(counts)
    first, count = _runs(repeated(hashes))
    out = []
    for a, n in zip(first.tolist(), count.tolist(), strict=True):
        k = int(np.searchsorted(ends, a, side="right"))
        while n > 0:  # a run may go on into the next stretch
            here = min(n, int(ends[k]) - a)
            out.append((*places[k, :2].tolist(), int(places[k, 2]) + a - int(ends[k] - counts[k]), here))
            a, n, k = a + here, n - here, k + 1
    columns = list(zip(*out, strict=True)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "n_bytes", "first", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the bytes under the recurring windows."""
    for batch in batches:
        spans, kept = [], []
        for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist(), strict=True):
            raw, own, rest, at = (text or "").encode(), [], [], 0
            for w in sorted(windows or [], key=lambda w: w["first"]):
                end = w["first"] + w["windows"] + LENGTH - 1
                if own and w["first"] <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": w["first"], "end": end})
            for span in own:
                rest.append(raw[at : span["start"]])
                at = span["end"]
            spans.append(own)
            kept.append(b"".join([*rest, raw[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``removed`` (byte ranges covered by LENGTH-byte strings that start more than once) and ``kept`` bytes.

    Texts are judged as they came in, so every occurrence goes.  Null counts as empty; texts under LENGTH bytes stay;
    repeated rows lose everything they share.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"))
    long = keyed.where(F.col("n_bytes") >= LENGTH)
    rows = stored(map_batches(long.select("text", "text_key"), _stretches,
                              "name long, content long, text_key long, n_bytes long, first long, windows long"), "stretches")
    by_name, by_content = Window.partitionBy("name"), Window.partitionBy("name", "content")
    met = (rows.where("name is not null").repartition("name")
           .withColumn("alike", F.count("*").over(by_content)).withColumn("number", F.row_number().over(by_content.orderBy("text_key", "first")))
           .withColumn("all", F.count("*").over(by_name)).where("all > 1"))
    met = stored(met.select("name", "text_key", "n_bytes", "first", "windows", "alike", "number", (F.col("alike") < F.col("all")).alias("open")), "met")
    place = ["text_key", "n_bytes", "first", "windows"]

    def texts_under(stretches: DataFrame, name: str) -> DataFrame:
        own = stored(stretches.groupBy("text_key", "n_bytes").agg(F.collect_list(F.struct("name", "first", "windows")).alias("stretches")), name)
        return long.join(own, ["text_key", "n_bytes"]).dropDuplicates(["text_key", "n_bytes"]).select("text_key", "text", "stretches")

    unsettled = met.where("open and number = 1")
    # One task could not hold all stretches of a crowded name: their windows are counted one by one.
    crowded = [r.name for r in unsettled.groupBy("name").count().where(F.col("count") > STRETCHES_PER_TASK).select("name").collect()]
    few = unsettled.where(~F.col("name").isin(crowded)) if crowded else unsettled
    tasks = max(1, -(-few.count() // STRETCHES_PER_TASK))
    contexts = map_batches(texts_under(few, "open"), _contexts, "name long, text_key long, n_bytes long, first long, windows long, bytes binary")
    settled = map_batches(contexts.repartition(tasks, "name"), _settle, "text_key long, n_bytes long, first long, windows long").select(place)
    if crowded:
        single = stored(map_batches(texts_under(unsettled.where(F.col("name").isin(crowded)), "crowded"), _single_windows,
                                    "window long, text_key long, n_bytes long, first long, windows long"), "single")
        again = single.groupBy("window").count().where("count > 1")
        settled = settled.union(single.join(again, "window", "left_semi").select(place))

    windows = rows.where("name is null").select(place).union(met.where("alike > 1").select(place)).union(settled.select(place)).distinct()
    spans = windows.groupBy("text_key", "n_bytes").agg(F.collect_list(F.struct("first", "windows")).alias("windows"))
    cut = keyed.join(stored(spans, "windows"), ["text_key", "n_bytes"], "left").select("doc_id", "text", "windows")
    return map_batches(cut, _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is long repeated text, and a digest of what is left of it."""
    cut = remove_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
