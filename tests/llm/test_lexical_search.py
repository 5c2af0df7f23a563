"""Ranked search against scoring every document, on small made-up corpora."""

import math
import random
import re

import numpy as np
import pytest

from concilia.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs, queries, kept):
    held = [(doc_id, terms_of(text)) for doc_id, text in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    total, length = len(held), sum(len(terms) for _, terms in held)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, terms in held:
            score = 0
            for term in set(terms_of(text)):
                holding = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
                norm = 50 + 50 * len(terms) * total // length
                tf = terms.count(term)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
            scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:kept], 1) if score < 0]
    return sorted(out)


def corpus(seed, documents=150):
    draw = random.Random(seed)
    words = [f"{draw.choice('abcdeéñ')}{k}" for k in range(60)]
    word = lambda: words[min(59, int(draw.expovariate(0.08)))]
    texts = [None, "", " .,; ", "A1-a1_A1", "one"] + [draw.choice(" -.\n").join(word() for _ in range(draw.choice([1, 5, 40]))) for _ in range(documents)]
    texts += texts[-8:] * 3  # copies: equal scores rank by id
    texts.append(" ".join(word() for _ in range(30_000)))
    draw.shuffle(texts)
    docs = [(7 * k % 1009, text) for k, text in enumerate(texts)]
    return docs, [(k, " ".join(word() for _ in range(draw.choice([1, 3, 12])))) for k in range(12)] + [(90, None), (91, "unheard of"), (92, "?!")]


@pytest.mark.parametrize(("seed", "block"), [(1, 2 << 20), (2, 300), (3, 1)])
def test_same_ranks_as_scoring_everything(spark, monkeypatch, seed, block):
    monkeypatch.setattr(lexical_search, "LIST_POSTINGS", block)
    monkeypatch.setattr(lexical_search, "FIRST_PLACES", 2)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 8 if seed == 2 else 2_000)
    docs, queries = corpus(seed)
    got = lexical_search.best_documents(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, rank int"),
                                        spark.createDataFrame(queries, "item_id long, text string"), kept=10)
    assert sorted(map(tuple, got.collect())) == every_score(docs, queries, 10)


def test_stops_before_the_lists_end():
    draw = np.random.default_rng(5)
    documents, terms = 20_000, 6
    held = draw.random((documents, terms)) < 0.5
    bounds = np.concatenate(([0], np.cumsum(held.sum(axis=1))))
    times = draw.geometric(0.3, bounds[-1])
    weights = np.array([900, 700, 500, 40, 20, 10])
    lists = lexical_search.ImpactLists(np.full(documents, 60), bounds, np.nonzero(held)[1], times, weights, documents, 60 * documents)
    docs, scores, looked_up = lists.best(np.arange(terms), np.arange(documents), 50)
    whole = np.array([lists.impact[a:b].sum() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    order = np.lexsort((np.arange(documents), -whole))[:50]
    assert docs.tolist() == order.tolist() and scores.tolist() == whole[order].tolist()
    assert looked_up < documents / 2
    assert lists.unseen.all() and not lists.asked.any()


def test_repeated_documents_and_queries_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red hen"), (4, "blue hen"), (5, "grey owl")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "red"), (1, "red"), (None, "hen")], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.best_documents(docs, queries).select("item_id", "rank", "doc_id").collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 1), (1, 2, 1), (1, 3, None), (None, 1, 4), (None, 2, None)], key=str)
    assert lexical_search.best_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0
