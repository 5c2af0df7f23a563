"""Token counts against a word-by-word search for the best split, on made-up words."""

import os
import random

from concilia.llm import token_counts as tc


def best_split(word, scores, lowest):
    best = [(0.0, 0)] + [(-1e18, 0)] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = (best[end - 1][0] + lowest, best[end - 1][1] + 1)
        for size in range(1, end + 1):
            score = scores.get(word[end - size : end])
            if score is not None and best[end - size][0] + score > best[end][0]:
                best[end] = (best[end - size][0] + score, best[end - size][1] + 1)
    return best[-1][1]


def test_counts_equal_the_best_split_of_each_word(spark):
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choice("abcé") for _ in range(n))
    scores = {p.encode(): -draw.uniform(1, 9) for p in {"a", "b", "▁", "▁a"} | {letters(draw.randint(1, 5)) for _ in range(60)}}
    vocabulary = tc.Vocabulary(scores)
    texts = [None, "", " \n", "x" * 70] + [" ".join(letters(draw.randint(1, 15)) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in tc.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert got[i] == (len(words), sum(best_split(tc.WORD_START + w.encode(), scores, vocabulary.lowest) for w in words))


def test_counts_of_a_real_vocabulary():
    scores = tc.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = [tc.WORD_START + w.encode() for w in ("the", "information", "ciónmente", "zzqx", "数据")]
    vocabulary = tc.Vocabulary(scores)
    assert tc.count_words(words, vocabulary).tolist() == [best_split(w, scores, vocabulary.lowest) for w in words]


def test_very_long_words_count_alike(monkeypatch):
    """Made-up words on both sides of the length limit, read in blocks that pieces straddle."""
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcé") for _ in range(n)).encode()
    vocabulary = tc.Vocabulary(scores := {letters(draw.randint(1, 6)): -draw.uniform(1, 9) for _ in range(80)})
    words = [letters(n) for n in (1, 20, 39, 40, 41, 64, 65, 300, 700)] + [b"x" * 90]
    expected = [best_split(w, scores, vocabulary.lowest) for w in words]
    assert tc.count_words(words, vocabulary).tolist() == expected
    monkeypatch.setattr(tc, "LONG_WORD", 40)
    for block in (16, 64, 1000):
        monkeypatch.setattr(tc, "LONG_BLOCK", block)
        assert tc.count_words(words, vocabulary).tolist() == expected


def test_a_word_of_a_megabyte():
    scores = tc.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary, part = tc.Vocabulary(scores), b"aGVsbG8gd29ybGQh"
    one, many = tc.count_words([part * 1000, part * (1 << 16)], vocabulary).tolist()
    assert abs(many / one - (1 << 16) / 1000) < 0.1
