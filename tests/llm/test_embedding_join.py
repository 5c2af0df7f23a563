"""The vector join against all pairs, on made-up vectors."""

import numpy as np
import pytest

from concilia.llm import embedding_join


@pytest.mark.parametrize("cell_rows", [5, 40, 10_000])
def test_same_links_as_all_pairs(spark, cell_rows):
    draw = np.random.default_rng(cell_rows)
    centres = draw.normal(size=(30, 6))
    x = centres[draw.integers(0, 30, 200)] * draw.uniform(0.5, 3, (200, 1)) + draw.normal(size=(200, 6)) * 0.25
    x[50:80] = x[0]
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    bad = [None, [0.0] * 6, [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf"), 0.0, 0, 0, 0, 0], [1.0, 2.0], []]
    rows += [(1000 + i, v and [None if c is None else float(c) for c in v]) for i, v in enumerate(bad)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=cell_rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    label = np.arange(200)
    for _ in range(200):
        label = np.where(close, label, 200).min(axis=1)
    assert got == {i: (int(close[i].sum()) - 1, int(label[i])) for i in range(200)} | {1000 + i: (0, 1000 + i) for i in range(len(bad))}


def test_vectors_of_every_length_link_with_their_own(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [1.0, 0.0]), (7, [1.0])]
    got = embedding_join.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(r[:] for r in got) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7)]


def test_empty_table(spark):
    assert embedding_join.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
