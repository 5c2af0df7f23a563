"""Importance resampling: draw the documents whose word sequences look most like a target collection's.

Every run of one to three words falls into one of a fixed number of buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the corpus does; a document's weight is the sum of its gains.  Adding Gumbel noise and
keeping the highest sums draws documents without replacement, with odds that follow their weights.

Texts are cut with Arrow's own functions.  Words become dictionary numbers, a longer run is the pair (shorter run, next
word), and the checksum that gives the bucket is taken once per distinct pair of a block of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import blocks, text_bytes
from concilia.session import stored

#: Everything but digits, lower-case a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000
SEED = 42
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
#: Light rows that one task sorts when documents are ranked.
ROWS_PER_RANGE = 500_000


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words in ``texts``, the text each belongs to (ascending), and each text's number of words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    coded, text = words.filter(filled).dictionary_encode(), np.asarray(text.filter(filled)).astype(np.int64)
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    word = np.asarray(coded.indices).astype(np.int64)
    nexts = np.array([b" " + name for name in names] or [b""], dtype=object)
    sums = np.fromiter(map(crc32, names), np.int64, len(names))
    run, found, owners = word, [sums[word] % buckets], [text]
    for extra in range(1, min(LONGEST_RUN, len(word))):
        pairs = pa.array(run[:-1] * len(names) + word[extra:]).dictionary_encode()
        distinct = np.asarray(pairs.dictionary)
        sums = np.fromiter(map(crc32, nexts[distinct % len(names)].tolist(), sums[distinct // len(names)].tolist()), np.int64, len(distinct))
        run = np.asarray(pairs.indices).astype(np.int64)
        inside = text[extra:] == text[:-extra]
        found.append((sums % buckets)[run[inside]])
        owners.append(text[extra:][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], owner[order], np.bincount(text, minlength=len(texts))


def bucketed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, and ``runs``: the buckets of all runs of words of a text, two bytes each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(text_bytes(batch.column("text"))[1]):
                part = batch.slice(first, last - first)
                found, owner, words = run_buckets(part.column("text"))
                ends = 2 * np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(part)))))
                runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(found.astype("<u2"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words, pa.int64()), runs.cast(pa.binary())], ["doc_id", "n_words", "runs"])

    return map_batches(docs.select("doc_id", "text"), cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs binary")


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch of ``bucketed`` rows, and the row of each."""
    sizes = np.asarray(pc.binary_length(batch.column("runs"))) // 2
    return np.frombuffer(b"".join(batch.column("runs").to_pylist()), "<u2"), np.repeat(np.arange(len(batch)), sizes)


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of ``bucketed`` rows fall into each bucket (one row per bucket reaches the driver)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_runs(batch)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in map_batches(rows.select("runs"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, one added to every count."""
    whole, aim = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole / ((s + 1.0) * aim))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def importance_weights(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (sum of gains; 0 without words) of ``bucketed`` rows."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = _runs(batch)
            sums = np.concatenate(([0], np.cumsum(gains[found])))
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(rows, weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel variate that depends on ``doc_id`` and ``seed`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank`` (null: not drawn).

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, ranked from 1 by falling score and
    then by ``doc_id``.  ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.  A null
    text counts as empty and weighs 0.  Repeated rows are documents of their own; an empty table gives no rows.
    """
    rows = stored(bucketed(docs), "runs")
    aim = bucketed(target.select(F.lit(0).alias("doc_id"), "text"))
    weighed = stored(importance_weights(rows, bucket_gains(bucket_counts(rows), bucket_counts(aim)))
                     .withColumn("score", F.col("weight") + gumbel_noise(seed)), "weights")
    total, long_enough = weighed.agg(F.count("*"), F.count_if(F.col("n_words") >= least_words)).first()
    # Rows are sorted over ranges of places; a row's place is its own within the range, after all rows of earlier ranges.
    order = [(F.col("n_words") < least_words).asc(), F.col("score").desc(), F.col("doc_id").asc()]
    ranges = max(1, -(-total // ROWS_PER_RANGE))
    placed = stored(weighed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "places")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = long_enough * percent // 100
    return (placed.join(before, "_range").withColumn("rank", F.when(rank <= drawn, rank))
            .select("doc_id", "n_features", "weight", "score", "rank", "n_words"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts."""
    return resampled(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
