"""Edited benchmark passages are found, other text is left alone.  Items and documents are made up for the test."""

import random

import numpy as np
import pytest

from concilia.llm import decontamination


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 4)))
    items = [[word() for _ in range(draw.randint(8, 70))] for _ in range(40)]
    rows, planted = [], set()
    for doc in range(400):
        text = [word() for _ in range(draw.randint(0, 200))]
        if doc % 2:
            i = draw.randrange(len(items))
            copy = list(items[i])
            for _ in range(draw.randint(0, len(copy) // 10)):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice([[], [word()], [copy[at], word()]])
            at = draw.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in copy]
            planted.add((doc, i))
        rows.append((doc, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, "...")]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "too short")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(got & planted) >= 0.98 * len(planted)
    assert not got - planted
    assert all(r.edits <= 0.2 * r.item_words for r in found)


@pytest.mark.parametrize("sizes", [(8, 11), (10, 10), (12, 17), (15, 15), (18, 26), (20, 20), (25, 25), (27, 40), (41, 90)])
def test_recall_with_a_fifth_of_the_words_replaced(sizes):
    draw = np.random.default_rng(sizes)
    words = lambda n: draw.integers(1, 2**64, n, dtype=np.uint64)
    items = [words(draw.integers(sizes[0], sizes[1] + 1)) for _ in range(2000)]
    texts = []
    for item in items:
        copy, edits = item.copy(), int(decontamination.TOLERANCE * len(item))
        copy[draw.choice(len(item), edits, replace=False)] = words(edits)
        texts.append(np.concatenate([words(20), copy, words(20)]))
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    found = decontamination._matches(np.concatenate(texts), bounds, items, decontamination.plan_walks(items))
    assert sum(t == i for t, i, _ in found) >= decontamination.RECALL * len(items)


def test_edit_distance_to_the_best_part_of_a_window():
    item = np.array([1, 2, 3, 4], np.uint64)
    windows = np.array([[9, 1, 2, 3, 4, 9], [9, 1, 3, 4, 9, 9], [9, 1, 2, 7, 3, 4], [9, 9, 9, 9, 9, 9]], np.uint64)
    assert decontamination.edit_distances(item, windows).tolist() == [0, 1, 1, 4]


def test_short_items_are_found_unchanged(spark):
    docs = [(1, "So: what IS the capital of Peru? Lima."), (2, "what is the capital"), (3, "of Peru"), (4, "what is the old capital of Peru"), (5, "lima lima")]
    items = [(1, "What is the capital of Peru?"), (2, "what is the capital of peru"), (3, "Lima"), (4, "..."), (5, None)]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r[:] for r in found.collect()) == [(1, 1, 6, 0), (1, 2, 6, 0), (1, 3, 1, 0), (5, 3, 1, 0)]


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert decontamination.benchmark_leaks(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b c d e f g h i")], items)).count() == 0
    assert decontamination.benchmark_leaks(spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([], items)).count() == 0
