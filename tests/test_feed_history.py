"""Stored months, the feed's publication history and the lifetimes of differences."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from frames import diff_rows
from concilia.operators.timeline import place_among
from concilia.plans import history, reconcile


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check(df, data_dir, sql):
    rel = duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    problem = diff_rows(df.collect(), rel.fetchall())
    assert not problem, problem


def test_publication_history(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = history.feed_as_of(spark, data_dir, out)
    check(stored, data_dir, history.FEED_AS_OF_SQL)
    ids = ", ".join(reconcile.F_SIDE.identity)
    for moment in ("2015-01-01 00:00:00", "2021-06-18 07:00:00", "2100-01-01 00:00:00"):
        latest = f"""SELECT {ids}, fecha_cargue FROM (SELECT *, rank() OVER (PARTITION BY {ids} ORDER BY fecha_cargue DESC) AS r
                     FROM ({reconcile.TYPED_FEED_SQL}) WHERE fecha_cargue < TIMESTAMP '{moment}') WHERE r = 1"""
        check(history.feed_at(stored, moment).select(*reconcile.F_SIDE.identity, "fecha_cargue"), data_dir, latest)


def test_lifetimes_equal_auditing_every_week(spark, data_dir):
    check(history.difference_lifetimes(spark, data_dir), data_dir, history.DIFFERENCE_LIFETIMES_SQL)


def test_a_difference_can_open_again(spark):
    # Made-up rows: one warehouse row; the feed publishes it before the second audit and once more before the fourth.
    day = dt.date(2024, 1, 2)
    w = spark.createDataFrame([(day, 7)], "fecha_corte date, codigo_neg long")
    f = spark.createDataFrame([(day, 7, dt.datetime(2024, 1, d)) for d in (6, 20)] + [(day, 7, None)], "fecha_corte date, codigo_negocio long, fecha_cargue timestamp")
    fridays = [dt.date(2024, 1, 5) + dt.timedelta(weeks=k) for k in range(5)]
    audits = spark.createDataFrame([(d, d - dt.timedelta(days=2), dt.datetime(d.year, d.month, d.day, 7)) for d in fridays], "fecha_ejecucion date, fin date, corte timestamp")
    got = sorted(tuple(r)[2:] for r in history.difference_episodes(w, f, audits).collect())
    assert got == [(fridays[0], fridays[0], fridays[1], 1, 1, 1), (fridays[3], fridays[4], None, 2, -1, -1)]
    assert history.difference_episodes(w, f, audits.limit(0)).count() == 0


def test_places_among_marks(spark):
    marks = spark.createDataFrame([(dt.datetime(2024, 1, d, h),) for d, h in [(3, 6), (3, 9), (5, 7)]], "m timestamp")
    times = [None, dt.datetime(1950, 1, 1), dt.datetime(2024, 1, 3, 6), dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 5, 8), dt.datetime(2105, 1, 1)]
    rows = place_among(spark.createDataFrame([(t,) for t in times], "t timestamp"), "t", marks, "m", "n").collect()
    assert {r.t: (r.n, r.n_next and r.n_next.day) for r in rows} == dict(zip(times, [(None, None), (0, 3), (1, 3), (2, 5), (3, None), (3, None)]))
