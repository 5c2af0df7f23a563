"""Source mixing and sharding on made-up rows, odd ones included."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from concilia.llm import frames, mixing, sharding


@pytest.mark.parametrize("seed", range(20))
def test_closest_sum_equals_trying_all_choices(seed):
    draw = random.Random(seed)
    lengths = sorted(draw.sample(range(1, 12), 3))
    spare, budget = [draw.randint(0, 3) for _ in lengths], draw.randint(0, 30)
    sums = {sum(a * b for a, b in zip(lengths, n, strict=True)) for n in itertools.product(*[range(k + 1) for k in spare])}
    chosen = mixing.closest_sum(lengths, spare, budget)
    assert sum(a * n for a, n in chosen.items()) == max(s for s in sums if s <= budget)
    assert all(n <= spare[lengths.index(a)] for a, n in chosen.items())


def test_targets_share_the_excess_by_weight():
    assert mixing.capped_targets([10, 100, 100], [5, 2, 1], 210, 3) == [30.0, 120.0, 60.0]
    assert mixing.capped_targets([0, 5], [5, 1], 5, 3) == [0.0, 5.0]
    assert mixing.capped_targets([], [], 0, 3) == []


def test_a_long_budget_is_met():
    draw = np.random.default_rng(1)
    lengths, counts = np.unique(draw.integers(1, 3000, 40_000), return_counts=True)
    taken = mixing.fit_lengths(lengths, counts, 12_345_678)
    assert np.dot(taken, lengths) == 12_345_678 and (taken <= counts).all() and (taken >= 0).all()


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.choice([0, 1, draw.randint(1, 90)])) for i in range(500)] + [(7, "a", 5)] * 3 + [(None, "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs, mixing.standard_weight).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(r[2] for r in rows)) < 1e-6
    assert Counter(got) == Counter(mixing.mix_sources(docs.repartition(7), mixing.standard_weight).collect())
    assert mixing.mix_sources(docs.limit(0), mixing.standard_weight).count() == 0


@pytest.mark.parametrize("rows_per_range", [10, 50_000])
def test_numbers_have_no_gaps(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(frames, "ROWS_PER_RANGE", rows_per_range)
    df = spark.range(300).selectExpr("id % 7 % 3 AS k", "id")
    got = defaultdict(list)
    for r in frames.numbered(df, ["k"], ["id"], "n", 300).collect():
        got[r.k].append(r.n)
    assert all(sorted(v) == list(range(len(v))) for v in got.values())


def test_linked_documents_share_a_shard_and_shards_are_even(spark):
    links = [None] * 100 + ["big"] * 60 + [f"pair{i // 2}" for i in range(80)] + [f"five{i // 5}" for i in range(60)]
    docs = spark.createDataFrame([(i, link) for i, link in enumerate(links)], "node long, link string")
    got = sharding.assign_shards(docs, 12).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(12)) and set(sizes.values()) == {25}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(25)) for s in slots.values())
    spread = defaultdict(set)
    for r in got:
        spread[r.link].add(r.shard)
    split = [k for k, s in spread.items() if k not in (None, "big") and len(s) > 1]
    assert len(split) <= 2
    assert len(spread["big"]) < 12  # it cannot fit into one shard, and started in all twelve


def test_moves_stay_within_the_room():
    wanted = {(0, 1): 5, (1, 0): 3, (0, 2): 9, (2, 1): 2}
    free = [0, 1, 4]
    granted = sharding.granted_moves(wanted, free)
    for s in range(3):
        assert sum(n for (_, b), n in granted.items() if b == s) - sum(n for (a, _), n in granted.items() if a == s) <= free[s]
    assert all(0 <= granted[k] <= n for k, n in wanted.items()) and granted[1, 0] == 3
