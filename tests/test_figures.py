"""Causes of differing figures against SQL, and each cause on made-up figures."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from conftest import duck
from frames import diff_rows
from concilia import presets
from concilia.plans import figures


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_same_rows_as_the_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rel, df = duck(data_dir).execute(figures.FIGURE_DIFFERENCE_CAUSES_SQL), figures.figure_difference_causes(spark, data_dir, out)
    assert df.columns == [d[0] for d in rel.description]
    rows = df.collect()
    assert rows
    problem = diff_rows(rows, rel.fetchall())
    assert not problem, problem
    written = spark.read.options(sep="|", header=True).csv(f"{out}/figures")
    assert written.count() == sum(r.cifras for r in rows)


def test_each_cause(spark):
    """Figures made up for the test: one fund's unit price on successive days."""
    day = lambda n: dt.date(2024, 3, n)
    # day: (values loaded into the warehouse cell, [(publication day, value in the feed), ...])
    days = {1: ([5], [(9, 5)]), 2: ([7, 7], [(9, 7)]), 3: ([None], [(9, 4)]), 4: ([6], [(9, 6), (10, 8)]), 5: ([9], [(9, 9000)]),
            6: ([11], [(9, 9)]), 7: ([12], [(9, 13)]), 8: ([2], [(9, 3), (9, 4)]), 10: ([3], [(9, 2)])}
    facts, feed = [], []
    for n, (loaded, published) in days.items():
        cells = [(3, 40), (5, 100)] + [(7, v) for v in loaded]
        facts += [(day(n), 2024, "Marzo", 5, "t", 1, "e", 1, k, None if v is None else Decimal(v)) for k, v in cells]
        feed += [(day(n), 40, 5, 1, 100, dt.datetime(2024, 4, p), Decimal(v)) for p, v in published]
    facts = spark.createDataFrame(facts, "fecha date, anno int, nombre_mes string, tipo_entidad int, nombre_tipo_entidad string, codigo_entidad int, "
                                         "nombre_entidad string, nivel4 int, nivel2 int, valor decimal(28,6)")
    feed = spark.createDataFrame(feed, "fecha_corte date, codigo_negocio long, tipo_entidad int, codigo_entidad int, tipo_participacion int, "
                                       "fecha_cargue timestamp, precio_cierre_fondo decimal(38,6)")
    others = {m: figures.F.lit(None).cast("decimal(38,6)") for m in presets.FEED_MEASURES if m != "precio_cierre_fondo"}
    got = figures.figure_differences(facts, feed.withColumns(others)).collect()
    assert {r.fecha_corte.day: r.causa for r in got} == {2: "celda repetida", 3: "sin valor", 4: "corregida", 5: "miles", 6: "dia anterior", 7: "otra", 10: "otra"}
    assert len(got) == 7 and {r.medida for r in got} == {"precio_cierre_fondo"}
