"""Ranked lexical search: the best documents for every query, by integer-scored term frequencies.

Every task turns its documents into impact lists, one per query term, with the highest score first.  A query then reads its
lists by the Best Position Algorithm: it goes directly to the first places not yet seen, looks up the whole score of each
document found there, and marks that document's places in all lists.  No unseen document can score more than the impacts
that stand where the seen places stop being contiguous, so a query ends once its last kept score is above their sum.
The best of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import LETTERS, word_hashes
from concilia.session import stored

KEPT = 50
#: Queries answered in one pass over the documents.
QUERIES_PER_PASS = 2_000
#: Impact lists are built over documents with about this many postings together.
LIST_POSTINGS = 2 << 20
#: Places read from each list in a query's first turn; every turn reads twice as many.
FIRST_PLACES = 32


class Query(NamedTuple):
    item: int  # its row in the table of queries
    terms: np.ndarray  # numbers of its distinct terms


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms, and the terms of ``vocabulary`` (sorted hashes) in each document with how often they occur.

    Documents without terms are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in word_hashes(batch.column("text"), LETTERS):
                sizes = np.diff(bounds)
                term = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
                known = vocabulary[term] == words if len(vocabulary) else np.zeros(len(words), bool)
                text = np.repeat(np.arange(last - first), sizes)[known]
                pair, times = np.unique(text * max(1, len(vocabulary)) + term[known], return_counts=True)
                ends = np.searchsorted(pair, np.arange(last - first + 1) * max(1, len(vocabulary))).astype(np.int32)
                terms, tf = (pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (pair % max(1, len(vocabulary)), times))
                rows = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(sizes, pa.int64()), terms, tf],
                                                  ["doc_id", "n_terms", "terms", "times"])
                yield rows.filter(pa.array(sizes > 0))

    return map_batches(docs.select("doc_id", "text"), count,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_terms long, terms array<int>, times array<int>")


def term_weight(documents: int, holding: int) -> int:
    """Thousandths of the logarithm of all documents over those that hold the term."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """The postings of a block of documents, by document and as one list per term with the highest impact first."""

    def __init__(self, n_terms: np.ndarray, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, documents: int, all_terms: int):
        length = 50 + 50 * n_terms * documents // all_terms
        doc = np.repeat(np.arange(len(n_terms)), np.diff(bounds))
        times = times.astype(np.int64)
        self.impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        self.terms, self.bounds = terms, bounds
        order = np.lexsort((-self.impact, terms))
        self.doc_at, self.impact_at = doc[order], self.impact[order]
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.unseen = np.ones(len(order), dtype=bool)
        self.asked = np.zeros(len(weights), dtype=bool)

    def scores(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole scores of documents for the terms asked for, and the documents' places in these lists."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.bounds[docs] - ends + sizes, sizes)
        wanted = self.asked[self.terms[at]]
        sums = np.concatenate(([0], np.cumsum(np.where(wanted, self.impact[at], 0))))
        return sums[ends] - sums[ends - sizes], self.place[at[wanted]]

    def best(self, terms: np.ndarray, ids: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``kept`` best documents for ``terms`` (equal scores by ascending id), their scores, and how many were looked up."""
        lists = [[int(a), int(b)] for a, b in zip(self.starts[terms], self.starts[terms + 1], strict=True) if a < b and self.impact_at[a] > 0]
        self.asked[terms] = True
        docs, scores, marked, places, looked_up = np.zeros(0, np.int64), np.zeros(0, np.int64), [], FIRST_PLACES, 0
        while lists:
            ahead = [np.arange(a, min(a + places, b)) for a, b in lists]
            found = np.unique(self.doc_at[np.concatenate([own[self.unseen[own]] for own in ahead])])
            new, seen = self.scores(found)
            self.unseen[seen] = False
            marked.append(seen)
            looked_up += len(found)
            docs, scores = np.concatenate((docs, found)), np.concatenate((scores, new))
            top = np.lexsort((ids[docs], -scores))[:kept]
            docs, scores = docs[top], scores[top]
            for own in lists:  # the best position: up to here every place has been seen
                rest = self.unseen[own[0] : own[1]]
                step = int(rest.argmax())
                own[0] = own[0] + step if rest[step] else own[1]
            lists = [own for own in lists if own[0] < own[1]]
            if len(docs) == kept and sum(int(self.impact_at[a]) for a, _ in lists) < scores[-1]:
                break
            places *= 2
        self.asked[terms] = False
        for seen in marked:
            self.unseen[seen] = True
        return docs[scores > 0], scores[scores > 0], looked_up


def _ranked(rows: DataFrame, queries: list[Query], weights: np.ndarray, documents: int, all_terms: int, kept: int) -> DataFrame:
    """The best documents of every block of documents for every query: ``item``, ``doc_id``, ``score``."""
    def search(blocks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(blocks).combine_chunks()
        doc_ids = table.column("doc_id").combine_chunks()
        # Places of ids in ascending order stand for the ids, null last.
        ids = np.empty(len(table), np.int64)
        ids[np.asarray(pc.sort_indices(doc_ids))] = np.arange(len(table))
        terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
        bounds = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(terms))))).astype(np.int64)
        lists = ImpactLists(np.asarray(table.column("n_terms")), bounds, np.asarray(terms.flatten()), np.asarray(times.flatten()), weights, documents, all_terms)
        for query in queries:
            docs, scores, _ = lists.best(query.terms, ids, kept)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query.item), pa.int32()), doc_ids.take(pa.array(docs)), pa.array(scores)],
                                             ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= LIST_POSTINGS:
                yield from search(block)
                block, size = [], 0
        if block:
            yield from search(block)

    return map_batches(rows, run, f"item int, doc_id {rows.schema['doc_id'].dataType.simpleString()}, score long")


def _queries(part: pa.Table) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """Ids of the queries, the sorted hashes of all their terms, and each query's term numbers; rows with equal ids are one query."""
    ids, words_of = [], {}
    for first, last, words, bounds in word_hashes(part.column("text"), LETTERS):
        for k in range(first, last):
            words_of.setdefault(part.column("item_id")[k].as_py(), []).append(words[bounds[k - first] : bounds[k - first + 1]])
    ids = list(words_of)
    hashes = [np.unique(np.concatenate(words_of[i])) for i in ids]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return ids, vocabulary, [np.searchsorted(vocabulary, own) for own in hashes]


def best_documents(docs: DataFrame, queries: DataFrame, kept: int = KEPT) -> DataFrame:
    """The ``kept`` highest-scoring documents for every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score`` above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.  Terms are runs of
    ASCII letters and digits and of all characters beyond ASCII, without regard to the case of A-Z.  Null and empty texts have
    none and find nothing.  Equal scores rank by ascending ``doc_id``.  Repeated documents rank one by one; queries with equal
    ids count as one.  Any number of queries is answered, in passes of bounded size.
    """
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    out = None
    for k in range(passes):
        part = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).select("item_id", "text").toArrow()
        ids, vocabulary, terms = _queries(part)
        rows = stored(postings(docs, vocabulary), "postings")
        documents, all_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
            holding[term] = n
        weights = np.array([term_weight(documents, n) for n in holding.tolist()], np.int64)
        best = _ranked(rows, [Query(i, own) for i, own in enumerate(terms)], weights, documents, all_terms, kept)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents nearest to every benchmark text by shared terms."""
    return best_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
