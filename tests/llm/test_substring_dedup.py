"""Removal of long repeats against a direct search, on made-up texts."""

import random
from collections import Counter

import pytest

from concilia.llm import substring_dedup

SIZE = substring_dedup.LENGTH


def direct(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + SIZE] for r in raw for i in range(len(r) - SIZE + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - SIZE + 1):
            if seen[r[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = [True] * SIZE
        out.append(bytes(b for b, g in zip(r, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_same_bytes_stay_as_by_direct_search(spark, seed):
    draw = random.Random(seed)
    letters = lambda n: "".join(draw.choice("abé ") for _ in range(n))
    passages = [letters(draw.randint(190, 420)) for _ in range(6)]
    texts = [None, "", "x" * 150, "ab" * 150, "z" * 199, "z" * 200, "y" * 201]
    for _ in range(40):
        text = letters(draw.randint(0, 300))
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            cut = draw.randint(0, 60)
            text += passage[cut : len(passage) - draw.randint(0, 60)] + letters(draw.randint(0, 80))
        texts += [text] * draw.choice([1, 1, 1, 2])
    got = dict(r[:] for r in substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "kept").collect())
    assert [bytes(got[i]) for i in range(len(texts))] == direct(texts)


def test_no_task_gets_all_stretches_of_a_crowded_name(spark, monkeypatch):
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage, settle = letters(300), substring_dedup._settle

    def watched(batches):
        got = list(batches)
        assert sum(len(b) for b in got) < 150
        return settle(iter(got))

    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_TASK", 20)
    monkeypatch.setattr(substring_dedup, "_settle", watched)
    texts = [letters(150) + passage + letters(150) for _ in range(300)]
    got = dict(r[:] for r in substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "kept").collect())
    assert [bytes(got[i]) for i in range(len(texts))] == direct(texts)


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
