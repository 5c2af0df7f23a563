"""Digests, roll-ups and renamed fund codes against SQL, and their laws on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from frames import diff_rows
from concilia import presets
from concilia.plans import digests, fund_matches, rollup

JOBS = [(digests.digest_compare, digests.DIGEST_COMPARE_SQL), (rollup.audit_rollup, rollup.AUDIT_ROLLUP_SQL),
        (fund_matches.fund_code_matches, fund_matches.FUND_CODE_MATCHES_SQL)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_same_rows_as_the_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    rel, df = duck(data_dir).execute(sql), job(spark, data_dir)
    assert df.columns == [d[0] for d in rel.description]
    problem = diff_rows(df.collect(), rel.fetchall())
    assert not problem, problem


def test_digests_of_equal_and_swapped_copies(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day, ids = dt.date(2024, 2, 29), "fecha_corte date, codigo_negocio long, tipo_entidad int, codigo_entidad int, tipo_participacion int"
    # Made-up rows: nulls in different places, and one identity held twice.
    a = spark.createDataFrame([(day, 7, None, 5, 1), (day, 7, 5, None, 1), (day, 8, 1, 1, 1), (day, 8, 1, 1, 1)], ids)
    b = spark.createDataFrame([(day, 7, None, 5, 1), (day, 7, None, 5, 1), (day, 8, 1, 1, 1), (day, 8, 1, 1, 1)], ids)
    for name, rows in {"a": a, "b": b, "c": a.repartition(3), "none": a.limit(0)}.items():
        digests.store_digests(rows, presets.FEED_SIDE, os.path.join(folder, name))
    compare = lambda x, y: sorted((r.nivel, r.codigo_negocio, r.filas_bodega, r.filas_feed) for r in digests.compare_digests(spark, os.path.join(folder, x), os.path.join(folder, y)).collect())
    assert compare("a", "c") == [] and compare("none", "none") == []
    assert compare("a", "b") == compare("b", "a") == [("anho", None, 4, 4), ("dia", None, 4, 4), ("fondo", 7, 2, 2), ("mes", None, 4, 4)]
    assert [r[2:] for r in compare("none", "a") if r[0] != "fondo"] == [(0, 4)] * 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_close_name_is_found(spark):
    draw = random.Random(3)
    # Made-up names of all lengths, each with copies up to three edits away.
    names = ["".join(draw.choice("abc ") for _ in range(n)).strip() or "a" for n in [1, 1, 2, 2, 3, 4, 5, 6, 9, 14, 25, 60] * 2]
    copies = []
    for name in names:
        letters = list(name)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "x"])
        copies.append("".join(letters).strip() or "b")
    table = lambda values, first: spark.createDataFrame([(1, 1, first + k, v) for k, v in enumerate(values)], "tipo_entidad int, codigo_entidad int, codigo_negocio long, name string")
    got = {(r.left.codigo_negocio, r.right.codigo_negocio): r.distancia for r in fund_matches.close_names(table(names, 0), table(copies, 100)).collect()}
    assert got == {(i, 100 + j): edits(a, b) for i, a in enumerate(names) for j, b in enumerate(copies) if edits(a, b) <= 2}


def test_plain_names():
    assert fund_matches.plain_name("  FONDO  Inversión \t Ñandú ") == "fondo inversion nandu"


def test_roll_up_adds_up(spark, small_dir):
    rows = rollup.audit_rollup(spark, small_dir).groupBy("nivel", "periodo").agg(F.sum("filas_bodega"), F.sum("filas_feed"), F.sum("celdas_con_diferencia")).collect()
    assert len(rows) == 12 and len({tuple(r)[2:] for r in rows}) == 1
