"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Shingles are ordered by hash, the frequent ones last.  Two sets that are similar enough share some of the first
shingles in that order (their prefixes), so only documents that do are compared.  A document whose prefix meets many
others gets a longer prefix and must share correspondingly more of it, which spares most comparisons.  Groups of
copies are joined through a few members first; after that only documents of different groups are compared, so a
group never costs all its pairs, and no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.components import connected_components
from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import distinct_per_text, mix, shingle_hashes, word_hashes
from concilia.session import shuffles_dropped, stored

WIDTH = 5
#: Documents link when 5 * shared shingles >= 4 * all their shingles (Jaccard similarity 0.8).
SHARED, WHOLE = 5, 4
#: A shingle in this many documents is frequent; at most FREQUENT_MOST of them are told apart (8 bytes each per task).
#: Both only steer the cost.
FREQUENT = 16
FREQUENT_MOST = 1 << 22
#: Members of a group that the others are compared with first.
HUBS = 4
#: Another turn with other such members follows while at least one in this many comparisons finds a link.
WORTHWHILE = 10
PARTNERS_PER_TASK_GROUP = 256
#: A shingle shared by more sets than this makes them a crowd, which is compared in blocks instead of pair by pair.
CROWD = 32
BLOCK_SETS = 500
#: Shingles that two blocks are compared by at once (4 bytes for each and every set).
BLOCK_SHINGLES = 4096


def _sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, words, bounds in word_hashes(column):
        yield first, last, *distinct_per_text(*shingle_hashes(words, bounds, WIDTH))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def frequent_shingles(docs: DataFrame, most: int = FREQUENT_MOST) -> tuple[np.ndarray, int]:
    """The most frequent shingles, counted over all documents: sorted leading bits of their hashes, and the bits left out.

    Shingles travel as sorted lists per hash range, counted within each block of texts first.  A range holds those of
    about 2000 documents, so 32 more bits of each hash tell them apart at any size.
    """
    range_bits = max(6, (docs.count() // 2000).bit_length())
    cut = 32 - range_bits
    edges = np.arange(1, 1 << range_bits).astype(np.uint64) << np.uint64(32)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, values, _ in _sets(batch.column(0)):
                seen, counts = np.unique(values >> np.uint64(cut), return_counts=True)
                bounds = np.concatenate(([0], np.searchsorted(seen, edges), [len(seen)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << range_bits), pa.int32()), _lists(seen.astype(np.uint32).view(np.int32), bounds), _lists(counts.astype(np.int32), bounds)],
                    ["range", "shingles", "counts"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = []
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("shingles")))
            high = np.repeat(np.asarray(batch.column("range"), np.int64) << 32, sizes)
            got.append((high | np.asarray(batch.column("shingles").flatten()).view(np.uint32), np.asarray(batch.column("counts").flatten())))
        if got:
            values, counts = (np.concatenate(x) for x in zip(*got, strict=True))
            order = np.argsort(values)
            values, counts = values[order], counts[order]
            starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
            totals = np.add.reduceat(counts.astype(np.int64), starts) if len(starts) else starts
            often = totals >= FREQUENT
            yield pa.RecordBatch.from_arrays([pa.array(values[starts][often]), pa.array(totals[often])], ["shingle", "n"])

    lists = map_batches(docs.select("text"), parts, "range int, shingles array<int>, counts array<int>")
    counted = map_batches(lists.repartition("range"), sums, "shingle long, n long")
    with shuffles_dropped(docs.sparkSession):
        top = counted.orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toArrow()
    return np.sort(np.asarray(top.column(0).combine_chunks()).view(np.uint64)), cut


def _prefix(shingles: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's prefix, and how many shingles a partner's prefix must share with it.

    A similar set shares at least ``least`` shingles with this one, so the first ``n - least + need`` in any common
    order hold the first ``need`` shared ones.
    """
    n = len(shingles)
    least = -(-WHOLE * n // SHARED)
    crowded = int(np.count_nonzero(often[: n - least + 1]))
    need = min(least, 1 + min(n // 8, n // 32 + crowded))
    rare = shingles[~often]
    if len(rare) > n - least:  # frequent shingles alone make no similar set: do not reach for them
        need = min(need, len(rare) - (n - least))
    length = n - least + need
    return (rare[:length] if len(rare) >= length else np.concatenate((rare, shingles[often][: length - len(rare)]))), need


def profiles(docs: DataFrame, frequent: np.ndarray, cut: int) -> DataFrame:
    """Per document: a hash of its text, the size of its shingle set, a hash of the set, its prefix, and how much of it partners must share."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, bounds in _sets(batch.column("text")):
                often = np.zeros(len(values), dtype=bool)
                if len(frequent):
                    often = frequent[np.minimum(np.searchsorted(frequent, values >> np.uint64(cut)), len(frequent) - 1)] == values >> np.uint64(cut)
                sums = np.concatenate(([0], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))).astype(np.uint64)
                sizes = np.diff(bounds)
                own = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
                heads = [_prefix(values[a:b], often[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ends = np.concatenate(([0], np.cumsum([len(h) for h, _ in heads])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), batch.column("text_id").slice(first, last - first), pa.array(sizes.astype(np.int64)), pa.array(own.view(np.int64)),
                     pa.array([need for _, need in heads], pa.int32()), _lists(np.concatenate([h for h, _ in heads]).view(np.int64), ends)],
                    ["doc_id", "text_id", "n_shingles", "set_id", "need", "prefix"])

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), profile, "doc_id long, text_id long, n_shingles long, set_id long, need int, prefix array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (hub, part) with the hub's own text first: the pairs that are similar enough."""
    hub, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, others = batch.column("hub").to_pylist(), batch.column("other").to_pylist()
        linked = []
        for first, last, values, bounds in _sets(batch.column("text")):
            for i in range(first, last):
                mine = values[bounds[i - first] : bounds[i - first + 1]]
                if others[i] is None:
                    hub, own = hubs[i], mine
                elif hub == hubs[i] and len(own) and len(mine):
                    shared = int(np.count_nonzero(own[np.minimum(np.searchsorted(own, mine), len(own) - 1)] == mine))
                    if SHARED * shared >= WHOLE * (len(own) + len(mine) - shared):
                        linked.append((hub, others[i]))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) of sets whose similarity reaches the threshold; ``texts`` has each set's text.

    A set with many partners is compared in several groups, so no task gets them all.
    """
    parts = pairs.groupBy("a").agg((F.count("*") / PARTNERS_PER_TASK_GROUP).cast("int").alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts") + 1).alias("part"))
    wanted = dealt.select(F.col("b").alias("set_id"), F.col("a").alias("hub"), "part", F.col("b").alias("other")).unionByName(
        dealt.select(F.col("a").alias("set_id"), F.col("a").alias("hub"), "part", F.lit(None).cast("long").alias("other")).distinct())
    # One merge join at every size: texts move once to meet what asks for them, and once to their hub.
    rows = wanted.join(texts.hint("merge"), "set_id").select("hub", "part", "other", "text")
    ordered = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.asc_nulls_first("other"))
    return map_batches(ordered, _compare, "a long, b long")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` (rows) shares with each one of ``right`` (columns)."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (left, right)]
    both = np.intersect1d(*[np.unique(values) for values, _ in sides], assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    if not len(both):
        return shared
    places = []
    for values, owner in sides:
        at = np.minimum(np.searchsorted(both, values), len(both) - 1)
        held = both[at] == values
        order = np.argsort(at[held], kind="stable")
        places.append((at[held][order], owner[held][order]))
    for first in range(0, len(both), BLOCK_SHINGLES):
        holds = []
        for (at, owner), n in zip(places, shared.shape, strict=True):
            a, b = np.searchsorted(at, (first, first + BLOCK_SHINGLES))
            holds.append(np.zeros((n, min(BLOCK_SHINGLES, len(both) - first)), np.float32))
            holds[-1][owner[a:b], at[a:b] - first] = 1
        shared += holds[0] @ holds[1].T
    return shared


def _links_between(group: pa.Table) -> pa.Table:
    """Links that join the sets of two blocks, or of one with itself; one for each two parts that they connect."""
    ids, low = np.asarray(group.column("set_id")), np.asarray(group.column("block")) == group.column("low")[0].as_py()
    sets: list[np.ndarray] = []
    for _, _, values, bounds in _sets(group.column("text")):
        sets += np.split(values, bounds[1:-1])
    left = np.flatnonzero(low)
    right = left if low.all() else np.flatnonzero(~low)
    sizes, part, found = np.array([len(x) for x in sets]), np.arange(len(ids)), []
    shared = _common([sets[i] for i in left], [sets[j] for j in right]).astype(np.int64)
    similar = SHARED * shared >= WHOLE * (sizes[left][:, None] + sizes[right] - shared)
    for i, linked in zip(left, similar, strict=True):
        near = right[linked]
        for j in near[part[near] != part[i]]:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                found.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def links_in_crowds(crowds: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect the similar sets (``node``) of each crowd (``root``), compared in blocks of bounded size."""
    blocks = crowds.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = crowds.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "block").alias("low"), F.greatest(other, "block").alias("high")))
    rows = (placed.join(texts, placed.node == texts.set_id).select("root", "set_id", "text", "block", F.explode(meets).alias("meet"))
            .select("root", "meet.low", "meet.high", "block", "set_id", "text"))
    return rows.groupBy("root", "low", "high").applyInArrow(_links_between, "a long, b long")


def telling_shingles(left: DataFrame) -> DataFrame:
    """Each set's shared shingles without those in the most sets (``spared``: how many), as far as no partner in another group is lost.

    Similar sets share at least ``need`` shingles.  With all shingles in one order, both sets can go without their last
    ones as long as these are fewer than that, and still share the rest.  Half of them go: mostly passages that many
    unrelated texts quote.
    """
    # Sizes of similar sets differ by a factor of 1.25 at most, so their bands are the same or neighbours.
    near, own = Window.partitionBy("shingle").orderBy("band").rangeBetween(-1, 1), Window.partitionBy("set_id")
    met = (left.withColumn("band", F.floor(F.log("n") / math.log(1.3)).cast("int")).withColumn("size", F.count("*").over(Window.partitionBy("shingle")))
           .withColumn("asked", F.min("need").over(near)).withColumn("low", F.min("in_group").over(near)).withColumn("high", F.max("in_group").over(near))
           .where("low < high"))
    return (met.withColumn("place", F.row_number().over(own.orderBy("size", "shingle"))).withColumn("held", F.count("*").over(own))
            .withColumn("asked", F.min("asked").over(own)).where("held >= asked and place <= held - asked div 2")
            .select("shingle", "set_id", "n", "need", F.expr("asked div 2").alias("spared"), "in_group"))


def linked_groups(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """``set_id`` and ``root`` (smallest set_id reachable over links) of all sets that link with another one.

    ``shared`` says which sets (``set_id``, size ``n``) hold which ``shingle``; two sets are compared when they share at
    least the smaller ``need`` of them.  ``texts`` has each set's text.
    """
    left, links, turn = shared.withColumn("in_group", F.col("set_id")), None, 0
    while True:
        hubs = left.groupBy("shingle").agg(*[F.min(F.struct(F.xxhash64(F.lit(turn), F.lit(k), "set_id"), "set_id", "in_group")).alias(f"hub{k}") for k in range(HUBS)])
        hub = F.explode(F.array_distinct(F.array(*[F.struct(f"hub{k}.set_id", f"hub{k}.in_group") for k in range(HUBS)])))
        met = (left.join(hubs, "shingle").select("set_id", "need", "in_group", hub.alias("hub")).where("hub.in_group <> in_group")
               .groupBy("set_id", F.col("hub.set_id").alias("hub")).agg(F.count("*").alias("n"), F.first("need").alias("need")).where("2 * n >= need"))
        best = Window.partitionBy("set_id").orderBy(F.desc("n"), "hub")
        pairs = stored(met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= HUBS).select(F.col("hub").alias("a"), F.col("set_id").alias("b")), "pairs")
        found = stored(similar_pairs(pairs, texts), "links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links).withColumnsRenamed({"node": "set_id", "root": "in_group"})
        grouped = left.drop("in_group").join(groups, "set_id", "left").withColumn("in_group", F.coalesce("in_group", "set_id"))
        several = grouped.groupBy("shingle").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high").select("shingle")
        left, turn = stored(grouped.join(several, "shingle"), "between"), turn + 1
        if found.count() * WORTHWHILE <= pairs.count() or left.isEmpty():
            break
    size = Window.partitionBy("shingle")
    left = stored(telling_shingles(left), "telling")
    left = left.withColumn("size", F.count("*").over(size)).withColumn("first", F.min("set_id").over(size))
    crowded = left.where(F.col("size") > CROWD).select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    links = links.unionByName(links_in_crowds(connected_components(crowded), texts))
    # Pairs that meet in any crowded list are settled; the others share short lists only.
    left = stored(left.where(F.col("size") <= CROWD).drop("size", "first"), "short")
    right = left.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "need", "spared", "in_group")])
    between = (left.join(right, "shingle")
               .where((F.col("set_id") < F.col("set_id_b")) & (F.col("in_group") != F.col("in_group_b"))
                      & (SHARED * F.least("n", "n_b") >= WHOLE * F.greatest("n", "n_b")))
               .groupBy("set_id", "set_id_b").agg(F.count("*").alias("common"), F.first(F.least("need", "need_b") - F.greatest("spared", "spared_b")).alias("need"))
               .where("common >= need").select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")))
    links = links.unionByName(similar_pairs(stored(between, "pairs"), texts))
    return connected_components(links).withColumnRenamed("node", "set_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest doc_id reachable over links) of every document.

    Null and blank texts have no shingles and stay alone; a text of fewer than five words is one shingle.  Repeated
    rows stay, each with its own text's result.  Sets are told apart by a 64-bit hash.
    """
    known = stored(profiles(docs, *frequent_shingles(docs)), "profiles")
    full = known.where("n_shingles > 0")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("text_id", "doc_id")).alias("held_by"), F.first("n_shingles").alias("n"), F.first("need").alias("need"))

    by_shingle = Window.partitionBy("shingle")
    postings = full.select("set_id", "need", F.explode("prefix").alias("shingle"))
    met = (postings.withColumn("low", F.min("set_id").over(by_shingle)).withColumn("high", F.max("set_id").over(by_shingle))
           .withColumn("asked", F.min("need").over(by_shingle)).where("low < high").select("shingle", "set_id", "asked").distinct())
    met = stored(met, "met")
    # Sets that share fewer shingles than any set they meet asks for have no partner; the others' texts are fetched.
    meetings = met.groupBy("set_id").agg(F.count("*").alias("met"), F.min("asked").alias("asked")).where("met >= asked")
    suspects = stored(meetings.select("set_id").join(sets, "set_id"), "suspects")
    shared = stored(met.drop("asked").join(suspects.select("set_id", "n", "need"), "set_id"), "shared")
    # One document per set is asked for its text, by content and id together: ids may repeat or be null.
    held = suspects.select("set_id", F.col("held_by.text_id").alias("text_id"), F.col("held_by.doc_id").alias("held_id"))
    same = (F.xxhash64("text") == F.col("text_id")) & F.col("doc_id").eqNullSafe(F.col("held_id"))
    texts = docs.select("doc_id", "text").join(held.hint("merge"), same)
    texts = stored(texts.dropDuplicates(["set_id"]).select("set_id", "text"), "texts")

    roots = linked_groups(shared, texts)
    members = sets.select("set_id", "first_doc").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = members.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    found = members.join(smallest, "root").select("set_id", "component_id")
    return (full.join(found, "set_id").select("doc_id", "n_shingles", "component_id")
            .unionByName(known.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return near_duplicates(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
