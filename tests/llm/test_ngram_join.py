"""The shingle join against a comparison of all pairs, on small made-up corpora."""

import random

import pytest

from concilia.llm import ngram_join
from concilia.llm.components import connected_components


def components_by_all_pairs(rows):
    sets = []
    for _, text in rows:
        words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min(doc, low.get(find(i), doc))
    return sorted((doc, len(sets[i]), low[find(i)]) for i, (doc, _) in enumerate(rows))


def corpus(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz é ñ".split()) + str(draw.randrange(30))
    shared = " ".join(word() for _ in range(60))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([6, 30, 80, 300]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 30)):
                copy[draw.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * draw.choice([1, 1, 2])
    texts += [f"{shared} {' '.join(word() for _ in range(40))}" for _ in range(25)]  # many texts around one passage
    draw.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_groups_as_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 4 if seed < 3 else 16)
    rows = corpus(seed)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == components_by_all_pairs(rows)


def test_crowds_compared_in_blocks_lose_no_link(spark, monkeypatch):
    for name, value in {"FREQUENT": 1 << 20, "CROWD": 3, "BLOCK_SETS": 7, "HUBS": 1}.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = corpus(4)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == components_by_all_pairs(rows)


def test_one_quoted_passage_makes_no_crowd_of_unrelated_texts(spark, monkeypatch):
    crowds, compare = [], ngram_join.links_in_crowds
    monkeypatch.setattr(ngram_join, "links_in_crowds", lambda sets, texts: crowds.append(sets.count()) or compare(sets, texts))
    # Sets 2k and 2k + 1 share three shingles of their own; shingle 0 is in all of them.
    shared = [(s, i, 100, 4) for i in range(80) for s in (0, *(1000 + 3 * (i // 2) + k for k in range(3)))]
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(104))) for i in range(80)]
    groups = ngram_join.linked_groups(spark.createDataFrame(shared, "shingle long, set_id long, n long, need int"),
                                      spark.createDataFrame(texts, "set_id long, text string"))
    assert groups.count() == 0 and crowds == [0]


def test_repeated_and_null_ids_lose_no_link(spark):
    # Made-up texts: two different ones share an id, and each has a near copy; one copy has no id.
    texts = [" ".join(f"{c}{k}" for k in range(60)) for c in "ab"]
    rows = [(1, texts[0]), (1, texts[1]), (5, texts[0] + " x"), (None, texts[1] + " y"), (None, texts[1] + " y"), (9, None)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1), (1, 1), (5, 1), (None, 1), (None, 1), (9, 9)], key=str)


def test_empty_table(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (205, 200), (200, 205)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 130)} | {200: 200, 205: 200}
