"""Mixing sources to target weights: how often each document goes into the training mix.

Every source gets a share of the whole budget by its weight, but never more than ``most`` times its own size.
Documents are counted by exact length; a source's budget is met by whole copies of all its documents, then by a
spread over all lengths, and the last words by a bounded-knapsack search over the lengths still available.  Which
documents of a length are taken follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.llm.frames import numbered, read_corpus, word_count
from concilia.session import ship_package, stored

#: Words of each source's budget that are left to the exact search.
FITTED_WORDS = 1 << 14


def capped_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Splits ``budget`` by weight; what a source cannot take (``most`` times its size) goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = float(budget)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(targets[i] for i in full))
        free -= full
    return targets


def closest_sum(lengths: Sequence[int], spare: Sequence[int], budget: int) -> dict[int, int]:
    """How many documents of each length add up to ``budget``, or else to the nearest sum below it.

    Bounded subset sum: bit s of ``reach`` says that s words can be made up; a length with n documents enters as
    groups of 1, 2, 4, ... documents.
    """
    reach, steps, within = 1, [], (1 << (budget + 1)) - 1
    for length, n in zip(lengths, spare, strict=True):
        group = 1
        while n > 0 and 0 < length <= budget and not reach >> budget & 1:
            take = min(group, n)
            more = (reach | reach << length * take) & within
            if more != reach:
                steps.append((length, take, reach))
                reach = more
            n, group = n - take, group * 2
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as the lengths allow."""
    order = np.argsort(-lengths)
    lengths, counts = lengths[order], counts[order]
    total = int(np.dot(lengths, counts))
    goal = min(round(budget), total)
    taken = np.zeros(len(lengths), dtype=np.int64)
    share, seen, sum_taken = max(0, goal - FITTED_WORDS) / max(total, 1), 0, 0
    for i, (length, n) in enumerate(zip(lengths.tolist(), counts.tolist(), strict=True)):
        seen += length * n
        if length:
            taken[i] = min(n, max(0, int((share * seen - sum_taken) // length)))
            sum_taken += length * int(taken[i])
    spare = counts - taken
    for i in np.flatnonzero(lengths):
        more = min(int(spare[i]), max(0, goal - sum_taken - FITTED_WORDS) // int(lengths[i]))
        taken[i], spare[i], sum_taken = taken[i] + more, spare[i] - more, sum_taken + more * int(lengths[i])
    small = lengths <= 2 * FITTED_WORDS
    chosen = closest_sum(lengths[small].tolist(), spare[small].tolist(), min(goal - sum_taken, 2 * FITTED_WORDS))
    for length, n in chosen.items():
        i = int(np.flatnonzero(lengths == length)[0])
        taken[i], spare[i], sum_taken = taken[i] + n, spare[i] - n, sum_taken + n * length
    over = np.flatnonzero((spare > 0) & (lengths > 0) & (sum_taken + lengths - goal < goal - sum_taken))
    if len(over):
        taken[over[-1]] += 1
    out = np.empty_like(taken)
    out[order] = taken
    return out


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """One source's rows (length, number of documents): copies of every document, and how many documents get one more."""
    source_size, target = int(group["_source_size"].iloc[0]), float(group["_target"].iloc[0])
    copies = int(target / source_size + 1e-9) if source_size else 0
    more = fit_lengths(group["_size"].to_numpy(), group["_n"].to_numpy(), target - copies * source_size) if source_size else 0
    return pd.DataFrame({"_rank": group["_rank"], "_size": group["_size"], "_base": copies, "_more": more})


def mix_sources(docs: DataFrame, weight_of: Callable[[int], float], most: float = 3.0, seed: int = 17) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to documents with ``doc_id``, ``source`` and ``size``.

    ``weight_of(k)`` is the weight of the k-th source by code point (a null source comes last); the budget is the sum
    of all sizes.  ``copies`` is how many times the mix takes the document; repeated rows count as documents of their
    own.  A source without words has target 0 and is not taken.  Equal lengths are told apart by a hash of ``doc_id``
    and ``seed``.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    counts = stored(docs.groupBy("source", F.col("size").alias("_size")).agg(F.count("*").alias("_n")), "lengths")
    sums = counts.groupBy("source").agg(F.sum(F.col("_size") * F.col("_n")), F.sum("_n")).collect()  # one row per source
    sums = sorted(sums, key=lambda r: (r[0] is None, r[0] or ""))
    targets = capped_targets([r[1] for r in sums], [weight_of(k) for k in range(len(sums))], sum(r[1] for r in sums), most)
    sources = spark.createDataFrame([(r[0], k, r[1], t) for k, (r, t) in enumerate(zip(sums, targets, strict=True))],
                                    "_source string, _rank int, _source_size long, _target double")
    same = F.col("source").eqNullSafe(F.col("_source"))
    ship_package(spark)
    plan = (counts.join(sources, same).groupBy("_rank")
            .applyInPandas(_plan, "_rank int, _size long, _base long, _more long"))
    ranked = numbered(docs.join(sources, same).withColumn("_size", F.col("size")).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id")),
                      ["_rank", "_size"], ["_order", "doc_id"], "_place", sum(r[2] for r in sums))
    return (ranked.join(plan, ["_rank", "_size"])
            .withColumn("copies", F.col("_base") + (F.col("_place") < F.col("_more")).cast("long"))
            .select(*docs.columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), "copies"))


def standard_weight(k: int) -> float:
    """Weights of the standard mix: 5, 2, 1, repeating."""
    return (5.0, 2.0, 1.0)[k % 3]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard mix of all documents: each one's size, its source's target, and the words the mix takes of it."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(stored(docs, "sizes"), standard_weight)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
