"""Paragraphs that recur in other documents or further down in the same one, exactly or with small changes.

Every paragraph gets MinHash values of its word shingles, cut into bands.  The number of bands follows from the wanted
recall at the similarity threshold.  Paragraphs that collide in a band are compared exactly, and those that link form
groups; all but a group's first paragraph can go.

Passages that cross line breaks, or stand inside longer lines, are found as runs of words that recur exactly.  Every
run of LEAST_WORDS words is named after the smallest hash of the shorter runs inside it, so equal runs have equal names
and neighbours share theirs.  A stretch of neighbours with one name is kept as one row.  Only stretches whose name recurs
are compared, and single runs only where the same name meets different words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.frames import keyed, map_batches, read_corpus
from concilia.llm.ngram_join import SHARED, WHOLE, WIDTH, linked_groups
from concilia.llm.shingles import distinct_per_text, mix, powers, shingle_hashes, word_hashes
from concilia.llm.substring_dedup import Rolling, sliding_minimum
from concilia.session import stored, stored_alone

#: Shorter paragraphs recur by chance or as headings and are left alone.
LEAST_WORDS = 20
#: Words of the runs that name a longer one: fewer recur by chance, more make shorter stretches.
NAME_WORDS = 8
#: Most runs that one stretch describes.
MOST_RUNS = 32
#: Texts whose runs are joined in one step.
TEXTS_AT_ONCE = 500
RECALL = 0.999
BAND_ROWS = 4


def band_count(similarity: float = WHOLE / SHARED, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Fewest bands that let two paragraphs of this similarity collide with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def split_paragraphs(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of all texts, the text each belongs to, and its number in the text (from 0)."""
    lines = pc.split_pattern(text.cast(pa.large_string()).fill_null(""), "\n")
    owner = np.asarray(pc.list_parent_indices(lines))
    first = np.searchsorted(owner, np.arange(len(text)))
    return lines.flatten(), owner, np.arange(len(owner)) - first[owner]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set hash and band hashes of every paragraph that is long enough."""
    bands = band_count()
    factors = powers(0xD1342543DE82EF95, bands * BAND_ROWS + 1)[1:]
    for batch in batches:
        lines, owner, number = split_paragraphs(batch.column("text"))
        text_start, before = np.zeros(len(batch), np.int64), 0
        for first, last, words, bounds in word_hashes(lines):
            begins, opens = before + bounds[:-1], number[first:last] == 0
            text_start[owner[first:last][opens]] = begins[opens]
            before += len(words)
            long = np.flatnonzero(np.diff(bounds) >= LEAST_WORDS)
            if not len(long):
                continue
            values, starts = distinct_per_text(*shingle_hashes(words, bounds, WIDTH))
            sizes, inside = np.diff(starts), np.repeat(np.diff(bounds) >= LEAST_WORDS, np.diff(starts))
            values, starts = values[inside], np.concatenate(([0], np.cumsum(sizes[long])))
            sums = np.concatenate(([0], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))).astype(np.uint64)
            keys = np.empty((len(long), bands), dtype=np.uint64)
            for band in range(bands):
                key = np.full(len(long), band, dtype=np.uint64)
                for row in range(BAND_ROWS):
                    key = mix(key + np.minimum.reduceat(values * factors[band * BAND_ROWS + row], starts[:-1]))
                keys[:, band] = key
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(owner[first + long])), pa.array(number[first + long].astype(np.int32)),
                 pa.array(begins[long] - text_start[owner[first + long]]),
                 pa.array(np.diff(bounds)[long].astype(np.int64)), pa.array(sizes[long].astype(np.int64)),
                 pa.array(mix(sums[starts[1:]] - sums[starts[:-1]] + sizes[long].astype(np.uint64)).view(np.int64)),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))],
                ["_key", "paragraph", "first_word", "n_words", "n", "set_id", "bands"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the wanted paragraphs of each document."""
    for batch in batches:
        lines, owner, number = split_paragraphs(batch.column("text"))
        first = np.searchsorted(owner, np.arange(len(batch)))
        wanted = [(first[i] + w["paragraph"], w["set_id"]) for i, own in enumerate(batch.column("wanted").to_pylist()) for w in own]
        yield pa.RecordBatch.from_arrays([pa.array([s for _, s in wanted], pa.int64()), lines.take(pa.array([i for i, _ in wanted], pa.int64())).cast(pa.string())],
                                         ["set_id", "text"])


def _stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[Rolling, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of LEAST_WORDS words that share a name: the text they are in, their first word, number and name."""
    text, rolling = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), Rolling(words)
    if len(words) < LEAST_WORDS:
        return rolling, *[np.zeros(0, np.int64)] * 4
    at = np.flatnonzero(text[: len(text) - LEAST_WORDS + 1] == text[LEAST_WORDS - 1 :])
    names, text = sliding_minimum(rolling.all(NAME_WORDS), LEAST_WORDS - NAME_WORDS + 1)[at].view(np.int64), text[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    # Words that keep repeating share one name for long: cut them into stretches that a mask can describe.
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % MOST_RUNS == 0
    starts = np.flatnonzero(new)
    return rolling, text[starts], at[starts], np.diff(np.append(starts, len(at))), names[starts]


def _contents(rolling: Rolling, at: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Hashes of all words of each stretch."""
    return rolling.ranges(at, at + runs + LEAST_WORDS - 1).view(np.int64)


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and content of each text's stretches."""
    for batch in batches:
        for first, _, words, bounds in word_hashes(batch.column("text")):
            rolling, text, at, runs, names = _stretches(words, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(_contents(rolling, at, runs)), batch.column("_key").take(pa.array(first + text))], ["name", "content", "_key"])


def _named_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches with a name in ``alike`` or ``mixed``, the latter with the hash of every run; and one row per text with the first word of each line."""
    names_of = ["content", "doc_id", "_key", "at", "runs", "hashes", "lines"]
    for batch in batches:
        lines, owner, _ = split_paragraphs(batch.column("text"))
        sizes = np.concatenate([np.diff(bounds) for _, _, _, bounds in word_hashes(lines)] or [np.zeros(0, np.int64)])
        begins, opens = np.cumsum(sizes) - sizes, np.searchsorted(owner, np.arange(len(batch) + 1))
        begins -= begins[opens[:-1]][owner]
        unset, kind = pa.nulls(len(batch), pa.int64()), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([unset, batch.column("doc_id"), batch.column("_key"), unset, unset, pa.nulls(len(batch), kind),
                                          pa.ListArray.from_arrays(pa.array(opens, pa.int32()), pa.array(begins))], names_of)
        wanted = {c: (np.asarray(batch.column(c).flatten()), np.asarray(pc.list_parent_indices(batch.column(c)))) for c in ("alike", "mixed")}
        for first, last, words, bounds in word_hashes(batch.column("text")):
            rolling, text, at, runs, names = _stretches(words, bounds)
            # A name that recurs does so in every text that has it.
            alike, mixed = (np.isin(names, values[(of_text >= first) & (of_text < last)]) for values, of_text in wanted.values())
            kept = alike | mixed
            text, at, runs, mixed = text[kept], at[kept], runs[kept], mixed[kept]
            listed = np.where(mixed, runs, 0)
            ends = np.cumsum(listed)
            each = np.repeat(at - ends + listed, listed) + np.arange(listed.sum())
            hashes = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(rolling.ranges(each, each + LEAST_WORDS).view(np.int64)))
            own = pa.array(first + text)
            yield pa.RecordBatch.from_arrays([pa.array(_contents(rolling, at, runs)), batch.column("doc_id").take(own), batch.column("_key").take(own),
                                              pa.array(at - bounds[text]), pa.array(runs), hashes, pa.nulls(len(own), kind)], names_of)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring runs of a text whose first occurrences are neighbours too."""
    for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
        stretches = batch.column("stretches")
        text = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(stretches)))
        at, mask, source, source_at = (np.asarray(stretches.flatten().field(k)) for k in ("at", "mask", "source", "source_at"))
        held = [np.flatnonzero(mask >> k & 1) for k in range(MOST_RUNS)]
        run, held = np.repeat(np.arange(MOST_RUNS), [len(h) for h in held]), np.concatenate(held)
        text, at, source, source_at = text[held], at[held] + run, source[held], source_at[held] + run
        order = np.lexsort((at, text))
        text, at, source, source_at = (x[order] for x in (text, at, source, source_at))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (source_at[1:] != source_at[:-1] + 1)
        starts = np.flatnonzero(new)
        # Words that keep repeating lead back to the same place again and again: that is one passage too.
        n, own = np.diff(np.append(starts, len(at))), np.asarray(batch.column("_key"))[text[starts]]
        back, stays = source_at[starts], (source[starts] == own) & (source_at[starts] == at[starts])
        again = ((text[starts][1:] == text[starts][:-1]) & (at[starts][1:] == at[starts][:-1] + n[:-1]) & (source[starts][1:] == source[starts][:-1])
                 & (back[1:] >= back[:-1]) & (back[1:] < back[:-1] + n[:-1]) & ~stays[1:] & ~stays[:-1])
        starts = np.delete(starts, np.flatnonzero(again) + 1)
        sizes = np.diff(np.append(starts, len(at))) + LEAST_WORDS - 1
        yield pa.RecordBatch.from_arrays([batch.column("_key").take(pa.array(text[starts])), *map(pa.array, (at[starts], sizes, source[starts], source_at[starts]))],
                                         ["_key", "first_word", "n_words", "source", "source_at"])


def first_places(stretches: DataFrame) -> DataFrame:
    """For each ``content``: where its runs occur first (``source``, and ``source_at`` for its own first run), and a ``mask`` of the runs that do so there.

    A stretch whose name always has the same content recurs as a whole.  Others are compared run by run, once for each
    content, however often it occurs.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key", "at")
    contents = stored(stretches.groupBy("content").agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.first("runs").alias("runs"), F.first("hashes").alias("hashes")), "contents")
    whole = contents.where("size(hashes) = 0").select("content", F.col("first._key").alias("source"), F.col("first.at").alias("source_at"), F.expr("shiftleft(1L, int(runs)) - 1").alias("mask"))
    runs = contents.where("size(hashes) > 0").select("content", "copies", "first", F.posexplode("hashes").alias("k", "run"))
    firsts = (runs.groupBy("run").agg(F.sum("copies").alias("n"), F.min(F.struct("first.unnamed", "first.doc_id", "first._key", (F.col("first.at") + F.col("k")).alias("at"))).alias("first"))
              .where("n > 1").select("run", F.col("first._key").alias("source"), F.col("first.at").alias("run_at")))
    single = (runs.select("content", "k", "run").join(firsts, "run").groupBy("content", "source", (F.col("run_at") - F.col("k")).alias("source_at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, k)")).alias("mask")))
    return whole.unionByName(single)


def repeated_passages(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Recurring runs of at least LEAST_WORDS words wherever they stand, as far as ``lines`` does not cover them.

    A passage is left out if fewer than LEAST_WORDS of its words lie outside the paragraphs in ``lines``.
    """
    # Names are made twice instead of being kept: nearly all of them occur once, and they take as much room as the texts.
    names = map_batches(rows.select("_key", "text"), _names, "name long, content long, _key long")
    recurring = stored(names.groupBy("name").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
                       .select("name", (F.col("low") < F.col("high")).alias("mixed")), "recurring")
    wanted = stored(names.select("name", "_key").join(recurring, "name").groupBy("_key")
                    .agg(F.collect_set(F.when(~F.col("mixed"), F.col("name"))).alias("alike"), F.collect_set(F.when(F.col("mixed"), F.col("name"))).alias("mixed")), "wanted")
    kind = rows.schema["doc_id"].dataType.simpleString()
    named = stored(map_batches(rows.join(wanted, "_key").select("_key", "doc_id", "text", "alike", "mixed"), _named_stretches,
                               f"content long, doc_id {kind}, _key long, at long, runs long, hashes array<long>, lines array<long>"), "stretches")
    stretches = named.where("content is not null")
    met = (stretches.select("content", "_key", "at").join(first_places(stretches), "content").groupBy("_key")
           .agg(F.collect_set(F.struct("at", "mask", "source", "source_at")).alias("stretches")))
    found = stored(map_batches(met, _passages, "_key long, first_word long, n_words long, source long, source_at long"), "passages")
    # The first occurrences of a passage's runs are neighbours, so one passage of the source holds them all.
    kept = found.where("_key = source and first_word = source_at").select(
        "source", F.col("first_word").alias("start"), (F.col("first_word") + F.col("n_words") - LEAST_WORDS + 1).alias("end"))
    covered = lines.groupBy("_key").agg(F.collect_set(F.struct("first_word", "n_words")).alias("covered"))
    inside = F.aggregate(F.coalesce("covered", F.array().cast("array<struct<first_word:long,n_words:long>>")), F.lit(0).cast("long"), lambda total, x: total + F.greatest(
        F.lit(0), F.least(x.first_word + x.n_words, F.col("first_word") + F.col("n_words")) - F.greatest(x.first_word, F.col("first_word"))))
    texts = named.where("lines is not null").select("_key", "doc_id", "lines")
    return (found.join(covered, "_key", "left").where(F.col("n_words") - inside >= LEAST_WORDS).drop("covered")
            .join(kept, "source").where("source_at >= start and source_at < end").join(texts, "_key")
            .join(texts.select(F.col("_key").alias("source"), F.col("doc_id").alias("group_doc")).distinct(), "source")
            .select("doc_id", (F.size(F.filter("lines", lambda start: start <= F.col("first_word"))) - 1).alias("paragraph"), "n_words",
                    F.xxhash64("source", "start").alias("group_id"), "group_doc",
                    ((F.col("_key") != F.col("source")) | (F.col("first_word") != F.col("source_at"))).alias("removed"), "first_word"))


def recurring_lines(rows: DataFrame) -> DataFrame:
    """Lines of at least LEAST_WORDS words that recur, exactly or with small changes, by the ``_key`` of their text."""
    found = stored(map_batches(rows.select("_key", "text"), _profiles, "_key long, paragraph int, first_word long, n_words long, n long, set_id long, bands array<long>"), "paragraphs")
    # Equal paragraphs meet here; from now on each distinct one counts once.
    sets = stored(found.groupBy("set_id").agg(F.min(F.struct("_key", "paragraph")).alias("first"), F.first("n").alias("n"),
                                              F.first("bands").alias("bands"), F.count("*").alias("copies")), "distinct")
    by_band = Window.partitionBy("shingle")
    met = (sets.select("set_id", "n", F.explode("bands").alias("shingle"))
           .withColumn("low", F.min("set_id").over(by_band)).withColumn("high", F.max("set_id").over(by_band)).where("low < high"))
    shared = stored(met.select("shingle", "set_id", "n", F.lit(1).alias("need")), "collisions")
    wanted = (sets.join(shared.select("set_id").distinct(), "set_id").groupBy("first._key")
              .agg(F.collect_list(F.struct(F.col("first.paragraph").alias("paragraph"), "set_id")).alias("wanted")))
    texts = stored(map_batches(rows.join(wanted, "_key").dropDuplicates(["_key"]).select("text", "wanted"), _wanted, "set_id long, text string"), "texts")
    groups = linked_groups(shared, texts)
    named = (sets.join(groups, "set_id", "left").where("root is not null or copies > 1")
             .select("set_id", F.coalesce("root", "set_id").alias("group_id")))
    places = found.select("_key", "paragraph", "first_word", "n_words", "set_id").join(named, "set_id").join(rows.select("_key", "doc_id").distinct(), "_key")
    first = places.groupBy("group_id").agg(F.min("doc_id").alias("group_doc"),
                                           F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key", "paragraph")).alias("kept"))
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "_key", "paragraph")
    return places.join(first, "group_id").select("_key", "doc_id", "paragraph", "n_words", "group_id", "group_doc", (own > F.col("kept")).alias("removed"), "first_word")


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """One row per paragraph or passage that recurs elsewhere: where it is, its group, and whether it can go.

    ``group_doc`` is the smallest doc_id of the group; the group's first member, by doc_id (null last) and place,
    stays.  Paragraphs are lines of at least LEAST_WORDS words and may recur with small changes.  Passages are runs of
    at least LEAST_WORDS words that recur exactly across line breaks or inside longer lines; ``paragraph`` is the line
    they start in.  ``first_word`` counts the words of the text from 0.  Where words keep repeating, a passage that can go
    overlaps the one that stays, whose words stay.  Null texts have none.  Repeated rows are copies
    too.
    """
    rows = keyed(docs.select("doc_id", "text"))
    lines = stored_alone(docs.sparkSession, "lines", lambda: recurring_lines(rows))
    passages = stored_alone(docs.sparkSession, "outside_lines", lambda: repeated_passages(rows, lines))
    return lines.drop("_key").unionByName(passages)


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring paragraphs of all documents."""
    return repeated_paragraphs(read_corpus(spark, data_dir, "documents"))
