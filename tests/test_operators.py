"""Small operators: windows, exclusions, renames, casts, labels, stacking, alignment and run stamps."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from concilia.functions.dates import date_parts, stamp_run
from concilia.operators import filters, reshape
from concilia.sources.delimited import write_by_run_date


def test_filter_window_keeps_the_whole_last_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 2, 23, 59, 59),),
                                (dt.datetime(2024, 1, 3, 0, 0),)], "t timestamp")
    assert filters.filter_window(df, "t", "2024-01-01", "2024-01-02").count() == 2
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "d date")
    assert filters.filter_window(days, "d", None, "2024-01-02").count() == 2
    assert filters.filter_window(days, "d").count() == 3


def test_exclusions_renames_and_casts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "Code int, Name string")
    low = filters.lowercase_columns(df)
    assert low.columns == ["code", "name"]
    assert [r.code for r in filters.exclude_codes(low, "code", [1]).collect()] == [2]
    renamed = filters.project_rename(low, {"fondo": "code", "nombre": "name"})
    assert renamed.columns == ["fondo", "nombre"]
    assert dict(filters.cast_columns(low, {"code": "bigint"}).dtypes)["code"] == "bigint"


def test_count_labels_and_verdict_filter(spark):
    df = spark.createDataFrame([(3, 2), (2, 2), (None, 1)], "l long, r long")
    out = filters.flag_difference(filters.fill_counts(df, ["l", "r"]), "l", "r")
    rows = sorted(out.collect())
    assert [(r.diferencia, r.bool, r.validacion) for r in rows] == [
        (-1, 1, "Diferencia"), (0, 0, "Sin Diferencia"), (1, 1, "Diferencia")]
    assert filters.filter_verdict(out, sign=1).count() == 1
    assert filters.filter_verdict(filters.add_verdict(out, "l", "r"), "sin Diferencia").count() == 1


def test_union_align_and_absent_cells(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(reshape.union_all([a, b]).collect()) == sorted([(1, "x"), (2, None)])
    left = spark.createDataFrame([(1, 5), (2, 1)], "k int, cantidad long")
    right = spark.createDataFrame([(2, 3), (3, 4)], "k int, cantidad long")
    got = sorted(tuple(r) for r in reshape.align_counts(left, right, ["k"]).collect())
    assert got == [(1, 5, None), (2, 1, 3), (3, None, 4)]
    m = spark.createDataFrame([("A", dt.date(2024, 1, 1), True), ("A", dt.date(2024, 1, 2), False)],
                              "fund string, fecha date, presente boolean")
    assert [tuple(r) for r in reshape.absent_cells(m, "fund").collect()] == [(True, dt.date(2024, 1, 2), "A")]
    with pytest.raises(ValueError):
        reshape.union_all([])


def test_date_parts_run_stamp_and_run_folder(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
    row = stamp_run(date_parts(df, "d"), dt.datetime(2024, 3, 11, 8, 0)).first()
    assert (row.mes, row.anho, row.fecha_proceso) == (3, 2024, dt.datetime(2024, 3, 11, 8, 0))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = write_by_run_date(df, root, "summary", "2024-03-11")
    assert path == os.path.join(root, "F-523", "2024", "03_Marzo", "11", "summary") and os.path.isdir(path)
    assert write_by_run_date(df.limit(0), root, "empty", "2024-03-11", skip_empty=True) is None


def test_cutoff_dates_need_a_whole_date(spark):
    from concilia.functions.dates import parse_cutoff_date
    from concilia.functions.parse import parse_integer_text, parse_timestamp_text

    texts = ["2024-01-02T00:00:00.000", "02/01/2024", "2/1/2024", "2024", "2024-01", "31/02/2024", None, "N/D"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_cutoff_date("s").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, None, None, None]
    ts = [r.t for r in df.select(parse_timestamp_text("s").alias("t")).collect()]
    assert ts[0] == dt.datetime(2024, 1, 2) and ts[3] is None
    ints = spark.createDataFrame([("5",), ("5.0",), ("5.5",), ("x",), (None,)], "s string")
    assert [r.i for r in ints.select(parse_integer_text("s").alias("i")).collect()] == [5, 5, None, None, None]


def test_join_within_span(spark):
    from concilia.operators.joins import join_within_span

    spans = spark.createDataFrame([("A", dt.date(2024, 1, 2), dt.date(2024, 1, 4))],
                                  "fund string, fecha_minima date, fecha_maxima date")
    cells = spark.createDataFrame([("A", dt.date(2024, 1, d)) for d in (1, 2, 4, 5)] + [("B", dt.date(2024, 1, 3))],
                                  "fund string, fecha date")
    got = sorted(r.fecha.day for r in join_within_span(spans, cells, "fund", "fecha").collect())
    assert got == [2, 4]
