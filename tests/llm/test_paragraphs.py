"""Recurring paragraphs are found and unique ones are not, on made-up texts."""

import random

from concilia.llm import paragraphs


def test_near_copies_are_grouped_and_the_first_stays(spark):
    draw = random.Random(11)
    line = lambda n: [f"{draw.choice('abcdefgh')}{draw.randrange(500)}" for _ in range(n)]
    shared = [line(draw.randint(50, 90)) for _ in range(5)]
    rows, planted = [], {}
    for doc in range(120):
        text = [line(draw.randint(1, 60)) for _ in range(draw.randint(0, 4))]
        if doc % 3 == 0:
            k, at = draw.randrange(5), draw.randint(0, len(text))
            copy = list(shared[k])
            if doc % 2:
                copy[draw.randrange(2)] = "changed"
            text.insert(at, copy)
            planted[doc, at] = k
        rows.append((doc, "\n".join(" ".join(x) for x in text)))
    rows += [(500, None), (501, ""), (502, "\n\n")]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph) for r in got} == set(planted)
    first = {k: min(p for p, j in planted.items() if j == k) for k in planted.values()}
    assert {(r.doc_id, r.paragraph) for r in got if not r.removed} == set(first.values())
    assert all(r.group_doc == first[planted[r.doc_id, r.paragraph]][0] for r in got)


def test_bands_reach_the_recall():
    assert (1 - 0.8**4) ** paragraphs.band_count() <= 0.001


def _words(draw, n):
    return [f"{draw.choice('abcdefgh')}{draw.randrange(5000)}" for _ in range(n)]


def _broken(text, n):
    return "\n".join(" ".join(text[i : i + n]) for i in range(0, len(text), n))


def _found(spark, rows):
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.paragraph, r.first_word, r.n_words, r.group_doc, r.removed) for r in got)


def test_passages_of_short_lines_are_found(spark):
    draw = random.Random(3)
    verse = _words(draw, 160)
    rows = [(1, _broken(_words(draw, 30) + verse, 9)), (2, _broken(verse + _words(draw, 7), 16)), (3, _broken(_words(draw, 200), 10))]
    assert _found(spark, rows) == [(1, 3, 30, 160, 1, False), (2, 0, 0, 160, 1, True)]


def test_passages_inside_and_across_longer_lines_are_found(spark):
    draw = random.Random(4)
    inner, least = _words(draw, 55), _words(draw, 20)
    rows = [(3, " ".join(_words(draw, 40) + inner + _words(draw, 23)) + "\n" + " ".join(_words(draw, 7))), (4, " ".join(_words(draw, 300) + inner + _words(draw, 400))),
            (5, " ".join(_words(draw, 60) + least + _words(draw, 60))), (6, _broken(_words(draw, 35) + least + _words(draw, 31), 8)),
            (8, _broken(_words(draw, 10) + least[:19] + _words(draw, 10), 8))]
    assert _found(spark, rows) == [(3, 0, 40, 55, 3, False), (4, 0, 300, 55, 3, True), (5, 0, 60, 20, 5, False), (6, 4, 35, 20, 5, True)]


def test_words_that_keep_repeating_make_one_passage(spark):
    draw = random.Random(5)
    rows = [(1, "ha " * 300), (2, " ".join(_words(draw, 30)) + "\n" + "tick tock " * 40), (3, " ".join(_words(draw, 30)))]
    assert _found(spark, rows) == [(1, 0, 0, 20, 1, False), (1, 0, 1, 299, 1, True), (2, 1, 30, 21, 2, False), (2, 1, 32, 78, 2, True)]
