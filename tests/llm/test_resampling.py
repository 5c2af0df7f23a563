"""Importance resampling against counting every run of words one by one, on small made-up corpora."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from concilia.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def one_by_one(docs, target):
    held, aimed = [(doc_id, *runs(text)) for doc_id, text in docs], [runs(text)[1] for text in target]
    s, t = Counter(b for _, _, own in held for b in own), Counter(b for own in aimed for b in own)
    whole, aim = s.total() + 10_000, t.total() + 10_000
    out = []
    for doc_id, words, own in held:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * aim))) for b in own)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    eligible = sorted((-score, doc_id) for doc_id, _, _, score, words in out if words >= 20)
    rank = {doc_id: k for k, (_, doc_id) in enumerate(eligible[: len(eligible) * 5 // 100], 1)}
    return sorted((doc_id, n, weight, score, rank.get(doc_id), words) for doc_id, n, weight, score, words in out)


def test_same_weights_and_ranks_as_counting_one_by_one(spark, monkeypatch):
    draw = random.Random(4)
    word = lambda: draw.choice(["the", "Cat", "SAT", "été", "mañana", "x1", "日本"]) + str(draw.randrange(9))
    texts = [None, "", " ._[]` ", "One", "one two", "a\x7fb c", "É é"]
    texts += [draw.choice([" ", ", ", "\n_"]).join(word() for _ in range(draw.choice([2, 19, 20, 90]))) for _ in range(120)]
    texts += [" ".join(word() for _ in range(60_000))] + texts[20:30]
    docs = list(enumerate(texts))
    target = [" ".join(word() for _ in range(30)) for _ in range(15)] + [None]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, rank int").repartition(3)
    monkeypatch.setattr(resampling, "ROWS_PER_RANGE", 40)
    got = resampling.resampled(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == one_by_one(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, None)] * 20, "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resampled(docs.limit(0), target).count() == 0
    rows = resampling.resampled(docs, target.limit(0)).collect()
    assert len(rows) == 60 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
