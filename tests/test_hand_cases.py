"""Small hand-made inputs with known answers: reconciliation, gaps, labels and business days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.dates import date_serial, record_key
from concilia.functions.labels import classify_counts, share_class_group
from concilia.operators.calendar import (add_business_days, business_calendar, cutoff_window, run_window,
                                         split_by_year, subtract_business_days)
from concilia.plans import gaps, reconcile
from concilia.sources.tables import read_table

D = dt.date(2024, 1, 2)

# Participation classes per fund on each side, one row per class (one date, one entity); made up for the test.
WAREHOUSE_CLASSES = {10: [101, 501], 11: [101], 13: [101], 14: [101], 15: [101], 16: [101], 17: [101, 501]}
FEED_CLASSES = {10: [101, 501], 12: [101], 13: [101, 401], 14: [401], 15: [101, 101], 16: [101, 401, 401],
                17: [801]}


@pytest.fixture(scope="module")
def sides(spark):
    w_rows = [(D, 5, 1000, fund, c, f"w{fund}-{i}") for fund, cs in WAREHOUSE_CLASSES.items() for i, c in enumerate(cs)]
    f_rows = [(D, 5, 1000, fund, c, f"f{fund}-{i}") for fund, cs in FEED_CLASSES.items() for i, c in enumerate(cs)]
    w = spark.createDataFrame(w_rows, "fecha_corte date, tipo_entidad int, codigo_entidad int, codigo_neg long, "
                                      "tipo_participa int, payload string")
    f = spark.createDataFrame(f_rows, "fecha_corte date, tipo_entidad int, codigo_entidad int, codigo_negocio long, "
                                      "tipo_participacion int, payload string")
    return w, f


def _missing(w, f, side, gated, fan_out):
    ids, keys = reconcile.tallies(w, f)
    rows, cols = (w, reconcile.W_SIDE) if side == "left" else (f, reconcile.F_SIDE)
    out = reconcile.missing_rows(rows, cols, reconcile.unmatched_identities(ids, keys, side, gated))
    return reconcile.missing_rows_fan_out(rows, cols, out) if fan_out else out


def test_reconciliation_figures(sides):
    w, f = sides
    counts = reconcile.reconcile_counts(w, f)
    assert counts.where("bool = 1").count() == 6
    assert reconcile.surplus_report(counts).count() == 2
    expected = {(True, False): (4, 3), (True, True): (6, 3), (False, False): (6, 4)}
    for (gated, fan_out), (mfw, mff) in expected.items():
        assert _missing(w, f, "right", gated, fan_out).count() == mfw, (gated, fan_out)
        assert _missing(w, f, "left", gated, fan_out).count() == mff, (gated, fan_out)


def test_missing_rows_are_the_expected_ones(sides):
    w, f = sides
    got = sorted((r.codigo_negocio, r.tipo_participacion)
                 for r in _missing(w, f, "right", True, False).collect())
    assert got == [(12, 101), (13, 401), (16, 401), (16, 401)]
    got = sorted((r.codigo_neg, r.tipo_participa) for r in _missing(w, f, "left", True, False).collect())
    assert got == [(11, 101), (17, 101), (17, 501)]


def test_offsetting_errors_and_raw_verdicts(sides):
    w, f = sides
    _, keys = reconcile.tallies(w, f)
    off = {r.codigo_negocio: (r.cantidad, r.sin_par_bodega, r.sin_par_feed)
           for r in reconcile.offsetting_error_keys(keys).collect()}
    assert off == {14: (1, 1, 1)}
    raw = {r.codigo_negocio: r.observacion for r in reconcile.classify_counts_raw(w, f).collect()}
    assert raw[11] == "Validar cantidad_Datos_Abiertos"
    assert raw[12] == "Validar cantidad_TeraData"
    assert raw[10] == "sin Diferencia"


def test_swapping_sides_negates_differences(sides):
    w, f = sides
    there = {r.codigo_negocio: r.diferencia for r in reconcile.reconcile_counts(w, f).collect()}
    back = {r.codigo_negocio: r.diferencia
            for r in reconcile.reconcile_counts(f, w, reconcile.F_SIDE, reconcile.W_SIDE).collect()}
    assert there == {k: -v for k, v in back.items()}
    assert sum(there.values()) == w.count() - f.count()


def test_a_side_reconciled_with_itself_is_clean(spark, small_dir):
    w = reconcile.warehouse_side(spark, small_dir)
    assert reconcile.reconcile_counts(w, w, reconcile.W_SIDE, reconcile.W_SIDE).where("bool = 1").count() == 0
    ids, keys = reconcile.tallies(w, w, reconcile.W_SIDE, reconcile.W_SIDE)
    assert keys.where("left_unmatched > 0 OR right_unmatched > 0").count() == 0


@pytest.fixture(scope="module")
def gap_rows(spark):
    # Made-up report days of three funds; no fund reports on day 4.
    def day(n):
        return dt.date(2024, 3, n)

    rows = [("A", day(1)), ("A", day(2)), ("A", day(2)), ("A", day(5)), ("B", day(2)), ("B", day(3)), ("C", day(5))]
    return spark.createDataFrame(rows, "fund string, d date")


def test_gap_axes(gap_rows):
    cal = sorted((r.fund, r.fecha.day) for r in gaps.calendar_gaps(gap_rows, "fund", "d").collect())
    obs = sorted((r.fund, r.fecha.day) for r in gaps.observed_gaps(gap_rows, "fund", "d").collect())
    assert cal == [("A", 3), ("A", 4)]
    assert obs == [("A", 3)]
    spans = {r.fund: (r.r_teoricos, r.cantidad, r.diferencia)
             for r in gaps.series_completeness(gap_rows, "fund", "d").collect()}
    assert spans == {"A": (5, 3, 2), "B": (2, 2, 0), "C": (1, 1, 0)}
    assert gaps.presence_matrix(gap_rows, "fund", "d").count() == 3 * 4


def test_calendar_gaps_count_the_shortfall(spark, small_dir):
    w = reconcile.warehouse_side(spark, small_dir)
    per_fund = {r.codigo_neg: r.n for r in
                gaps.calendar_gaps(w, "codigo_neg", "fecha_corte").groupBy("codigo_neg").agg(
                    F.count(F.lit(1)).alias("n")).collect()}
    for r in gaps.series_completeness(w, "codigo_neg", "fecha_corte").collect():
        assert per_fund.get(r.codigo_neg, 0) == r.diferencia


def test_verdict_texts_and_class_groups(spark):
    rows = [(None, 1), (1, None), (2, 2), (3, 2), (2, 3), (None, None)]
    df = spark.createDataFrame(rows, "l long, r long")
    got = [r.v for r in df.select(classify_counts("l", "r", "L", "R").alias("v")).collect()]
    assert got == ["Validar L", "Validar R", "sin Diferencia", "El campo L tiene mas registros que el R",
                   "El campo R tiene mas registros que el L", "evaluar"]
    classes = [100, 399, 500, 599, 400, 499, 600, 699, 700, 799, 800, 899, 99, 900, None]
    df = spark.createDataFrame([(c,) for c in classes], "c int")
    got = [r.g for r in df.select(share_class_group("c").alias("g")).collect()]
    assert got == ["Clientes inversionistas"] * 4 + ["Inversionistas institucionales y/o profesionales"] * 2 + [
        "Cuentas omnibus"] * 2 + ["Otros inversionistas"] * 2 + ["Otros tipos de participaciones"] * 2 + ["NA"] * 3


@pytest.fixture(scope="module")
def cal(spark, small_dir):
    return business_calendar(spark, read_table(spark, small_dir, "festivos")).cache()


def _date(s):
    return dt.date.fromisoformat(s)


@pytest.mark.parametrize("start,n,expected", [
    ("2024-01-05", 0, "2024-01-05"), ("2024-01-05", 1, "2024-01-09"), ("2024-01-06", 0, "2024-01-09"),
    ("2024-01-06", 1, "2024-01-10"), ("2024-03-27", 1, "2024-04-01"), ("2024-12-31", 1, "2025-01-02")])
def test_add_business_days(spark, cal, start, n, expected):
    df = spark.createDataFrame([(_date(start), n)], "d date, n int")
    assert add_business_days(df, "d", "n", cal).first().resultado == _date(expected)


@pytest.mark.parametrize("start,n,expected", [
    ("2024-01-09", 1, "2024-01-05"), ("2024-01-06", 1, "2024-01-05"), ("2024-04-01", 2, "2024-03-26")])
def test_subtract_business_days(spark, cal, start, n, expected):
    df = spark.createDataFrame([(_date(start), n)], "d date, n int")
    assert subtract_business_days(df, "d", "n", cal).first().resultado == _date(expected)


def test_shifts_agree_with_numpy(spark, cal, small_dir):
    np = pytest.importorskip("numpy")
    holidays = [r.fecha for r in read_table(spark, small_dir, "festivos").collect()]
    starts = [dt.date(2023, 12, 20) + dt.timedelta(days=i) for i in range(60)]
    rows = [(d, n) for d in starts for n in range(0, 12)]
    df = spark.createDataFrame(rows, "d date, n int")
    fwd = {(r.d, r.n): r.resultado for r in add_business_days(df, "d", "n", cal).collect()}
    back = {(r.d, r.n): r.resultado for r in
            subtract_business_days(df.where("n >= 1"), "d", "n", cal).collect()}
    for d, n in rows:
        assert fwd[(d, n)] == np.busday_offset(d, n, roll="forward", holidays=holidays).astype(object)
        if n >= 1:
            assert back[(d, n)] == np.busday_offset(d, -n, roll="forward", holidays=holidays).astype(object)


def test_negative_offsets_are_rejected(spark, cal):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), -1)], "d date, n int")
    with pytest.raises(Exception):
        add_business_days(df, "d", "n", cal).collect()


@pytest.mark.parametrize("run,mode,start,end", [
    ("2024-01-10", "daily", "2024-01-05", "2024-01-05"), ("2024-01-11", "daily", "2024-01-06", "2024-01-09"),
    ("2024-04-03", "daily", "2024-03-28", "2024-04-01"), ("2024-01-12", "full", "2016-01-01", "2024-01-10"),
    ("2024-01-08", "skip", None, None), ("2024-01-13", "skip", None, None)])
def test_run_windows(spark, cal, run, mode, start, end):
    df = spark.createDataFrame([(_date(run),)], "t date")
    row = run_window(df, "t", cal).first()
    assert (row.modo, row.inicio, row.fin) == (mode, start and _date(start), end and _date(end))


def test_daily_windows_tile_the_calendar(spark, cal):
    days = spark.createDataFrame([(dt.date(2023, 1, 2) + dt.timedelta(days=i),) for i in range(400)], "t date")
    flagged = cal.where("es_habil").select(F.col("fecha").alias("t"))
    runs = days.join(flagged, "t")
    windows = sorted((r.inicio, r.fin) for r in cutoff_window(runs, "t", cal).collect())
    for (_, prev_end), (nxt_start, _) in zip(windows, windows[1:]):
        assert nxt_start == prev_end + dt.timedelta(days=1)


@pytest.mark.parametrize("start,end,pieces", [
    ("2016-01-01", "2017-12-31", [("2016-01-01", "2016-12-31"), ("2017-01-01", "2017-12-31")]),
    ("2016-01-01", "2017-01-01", [("2016-01-01", "2016-12-31"), ("2017-01-01", "2017-01-01")]),
    ("2016-03-15", "2018-03-05", [("2016-03-15", "2016-12-31"), ("2017-01-01", "2017-12-31"),
                                  ("2018-01-01", "2018-03-05")]),
    ("2018-01-01", "2017-01-01", [])])
def test_split_by_year(spark, start, end, pieces):
    df = spark.createDataFrame([(_date(start), _date(end))], "s date, e date")
    got = sorted((r.periodo_inicio, r.periodo_fin) for r in split_by_year(df, "s", "e").collect())
    assert got == [(_date(a), _date(b)) for a, b in pieces]


def test_serial_and_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 7)], "d date, f long")
    row = df.select(date_serial("d").alias("s"), record_key("d", "f").alias("k")).first()
    assert (row.s, row.k) == (45293, "452937")


def test_pivot_undoes_unpivot(spark):
    wide = spark.createDataFrame([(1, 3.0, None), (2, 5.0, 7.0)], "g int, a double, b double")
    long = wide.unpivot("g", ["a", "b"], "attr", "value").where("value IS NOT NULL") \
        .withColumn("attr", F.when(F.col("attr") == "a", 1).otherwise(2))
    from concilia.operators.aggregates import pivot_attributes
    back = pivot_attributes(long, ["g"], "attr", "value", {1: "a", 2: "b"})
    got = sorted((r.g, r.a, r.b) for r in back.collect())
    assert [(g, float(a), None if b is None else float(b)) for g, a, b in got] == [(1, 3.0, None), (2, 5.0, 7.0)]


def test_labels_match_the_preset(spark):
    assert presets.STATUS_LABELS[2] == "Liquidación"
    assert presets.MONTH_NAMES[0] == "Enero" and len(presets.MONTH_NAMES) == 12


def test_statutory_rules_reproduce_the_holiday_table(spark, small_dir):
    from concilia.operators.calendar import statutory_holidays

    table = {(r.fecha, r.nombre) for r in read_table(spark, small_dir, "festivos").collect()}
    rules = {(r.fecha, r.nombre) for r in statutory_holidays(spark, 2015, 2026).collect()}
    assert rules == table
    in_2025 = {d for d, _ in rules if d.year == 2025}
    assert len(in_2025) == 17


def test_easter_dates(spark):
    from concilia.operators.calendar import easter_sundays

    easter = {r.y: r.easter for r in easter_sundays(spark, 1961, 2038).collect()}
    assert [easter[y] for y in (1961, 2000, 2008, 2019, 2024, 2025, 2038)] == [dt.date(1961, 4, 2), dt.date(2000, 4, 23), dt.date(2008, 3, 23), dt.date(2019, 4, 21),
                   dt.date(2024, 3, 31), dt.date(2025, 4, 20), dt.date(2038, 4, 25)]


def test_dates_outside_the_calendar_are_late_rows_too(spark, small_dir):
    from concilia.plans.schedule import calendar, late_rows

    # Made-up records: a cut-off in 1950, a publication in 2105, a usual late one and one in time.
    rows = [(dt.date(1950, 1, 7), dt.datetime(1950, 1, 12, 6)), (dt.date(2100, 12, 30), dt.datetime(2105, 1, 5)),
            (dt.date(2024, 1, 2), dt.datetime(2024, 1, 9)), (dt.date(2024, 1, 2), dt.datetime(2024, 1, 3))]
    feed = spark.createDataFrame([(d, 7, 1, 1, 101, t) for d, t in rows],
                                 "fecha_corte date, codigo_negocio long, tipo_entidad int, codigo_entidad int, tipo_participacion int, fecha_cargue timestamp")
    got = {r.fecha_corte: (r.fecha_auditoria, r.retraso_habil) for r in late_rows(feed, calendar(spark, small_dir)).collect()}
    weekdays = lambda a, b: int(np.busday_count(a, b))
    assert got == {dt.date(1950, 1, 7): (dt.date(1950, 1, 11), 1),
                   dt.date(2100, 12, 30): (dt.date(2101, 1, 3), weekdays(dt.date(2101, 1, 3), dt.date(2105, 1, 5))),
                   dt.date(2024, 1, 2): (dt.date(2024, 1, 4), 2)}
