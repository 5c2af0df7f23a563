"""Quality scores of texts from a positive-unlabelled classifier.

Only texts marked good are trusted as examples; everything else the model learns from unlabelled text.  It minimises
the non-negative unbiased risk  p * R(positives as good) + max(0, R(unlabelled as bad) - p * R(positives as bad)),
where p, the share of good texts, is estimated from the marked rows.  The fit uses a bounded sample; scoring runs
over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import blocks, distinct_per_text, text_bytes, word_hashes

#: Most rows of each kind (positive, unlabelled) that the fit sees.
FIT_ROWS = 8_000
STEPS = 1500
BATCH_ROWS = 512
DECAY = 3e-3
THRESHOLD = 0.7


def text_features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per text: how its bytes are distributed, how often words repeat, and how long words and text are."""
    body, offsets = text_bytes(column)
    n = len(offsets) - 1
    out = np.zeros((n, 262), dtype=np.float32)
    for a, b in blocks(offsets):
        rows = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
        counts = np.bincount(rows * 256 + body[offsets[a] : offsets[b]], minlength=(b - a) * 256).reshape(b - a, 256)
        out[a:b, :256] = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    size = np.diff(offsets)
    for a, b, words, bounds in word_hashes(column):
        count = np.diff(bounds)
        distinct = np.diff(distinct_per_text(words, bounds)[1])
        owner = np.repeat(np.arange(b - a), count)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        out[a:b, 256] = np.log1p(count)
        out[a:b, 257] = np.log1p(distinct) / np.maximum(np.log1p(count), 1e-6)
        out[a:b, 258] = np.bincount(owner, again, b - a) / np.maximum(1, count)
        out[a:b, 259] = np.log1p(size[a:b] / np.maximum(1, count))
        out[a:b, 260] = distinct / np.maximum(1, count)
        out[a:b, 261] = count == 0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with the least non-negative unbiased risk (Adam over seeded batches)."""
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, spread = both.mean(0), both.std(0) + 1e-3
    sides = [(x - mean) / spread for x in (positive, unlabelled)]
    draw = np.random.default_rng(7)
    w, b = np.zeros(both.shape[1]), float(np.log(prior / (1 - prior)))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    mean_w, mean_b = np.zeros_like(w), 0.0
    for t in range(1, steps + 1):
        p, u = (x[draw.integers(0, len(x), min(len(x), BATCH_ROWS))] for x in sides)
        zp, zu = p @ w + b, u @ w + b
        good = -prior * _sigmoid(-zp) / len(p)  # slope of the positives' loss as good texts
        bad_p, bad_u = -prior * _sigmoid(zp) / len(p), _sigmoid(zu) / len(u)
        if np.logaddexp(0, zu).mean() < prior * np.logaddexp(0, zp).mean():
            good, bad_p, bad_u = np.zeros_like(good), -bad_p, -bad_u  # the bad texts' part cannot be negative: step back
        slope = np.concatenate([p.T @ (good + bad_p) + u.T @ bad_u + DECAY * w, [np.sum(good + bad_p) + np.sum(bad_u)]])
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        step = 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
        if t > steps // 2:  # the average of the later steps is steadier than the last one
            mean_w, mean_b = mean_w + w / (steps - steps // 2), mean_b + b / (steps - steps // 2)
    return mean_w / spread, float(mean_b - np.dot(mean_w, mean / spread))


def class_prior(good: int, marked: int) -> float:
    """Share of good texts, two standard errors below the marked rows' share: too high a prior hides bad texts."""
    share = good / marked if marked else 0.5
    return min(0.99, max(0.01, share - 2 * (share * (1 - share) / max(marked, 1)) ** 0.5))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their id: their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(list(rows), pa.list_(pa.float32()))], ["positive", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """Fits the model on up to ``fit_rows`` positives and as many unlabelled documents, the ones with the lowest hash of
    their id.

    Labels of held-out documents are not read.  A document marked both good and bad is not trusted.  Without
    positives or unlabelled text the model has no opinion: every score is the share of good texts.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    learned = marked.where(~held_out(F.col("doc_id")))
    n, good = learned.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    prior = class_prior(good, n)
    first = F.xxhash64(F.lit("fit"), "doc_id")
    positive = learned.where("quality = 1").select("doc_id", F.lit(True).alias("positive"))
    unlabelled = docs.select("doc_id").distinct().join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(False).alias("positive"))
    chosen = positive.orderBy(first).limit(fit_rows).unionByName(unlabelled.orderBy(first).limit(fit_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
    rows = map_batches(texts, _features, "positive boolean, features array<float>").toArrow()
    flat = rows.column("features").combine_chunks()
    values = np.asarray(flat.flatten()).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))
    mark = np.asarray(rows.column("positive"))
    if not mark.any() or mark.all():
        return np.zeros(262), float(np.log(prior / (1 - prior)))
    return fit_positive_unlabelled(values[mark], values[~mark], prior)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """Adds the model's score (0 to 1, higher is better) of ``text`` to documents; null counts as empty text."""
    weights, intercept = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _sigmoid(text_features(batch.column("text")) @ weights + intercept)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, name])

    return map_batches(docs, scored, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on (``predicted``)."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
