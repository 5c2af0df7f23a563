"""Hand-made cases of the one-to-one measure comparison between report rows and feed records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from concilia import presets
from concilia.plans.reconcile import measure_differences

W_ID = presets.WAREHOUSE_SIDE.identity
F_ID = presets.FEED_SIDE.identity
DAY = dt.date(2024, 1, 2)


def _measures(first, rest=Decimal("1.000000")):
    return [first] + [rest] * (len(presets.FEED_MEASURES) - 1)


def _frames(spark, left_rows, right_rows):
    dec = "decimal(38,6)"
    w_schema = ", ".join([f"{W_ID[0]} date", f"{W_ID[1]} bigint", *[f"{c} int" for c in W_ID[2:]],
                          *[f"{m} {dec}" for m in presets.WAREHOUSE_MEASURES]])
    f_schema = ", ".join([f"{F_ID[0]} date", f"{F_ID[1]} bigint", *[f"{c} int" for c in F_ID[2:]],
                          "fecha_cargue timestamp", *[f"{m} {dec}" for m in presets.FEED_MEASURES]])
    return spark.createDataFrame(left_rows, w_schema), spark.createDataFrame(right_rows, f_schema)


def test_one_to_one_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 4, 6, 0), dt.datetime(2024, 1, 20, 9, 30)
    one, two = Decimal("1.000000"), Decimal("2.000000")
    left = [
        (DAY, 10, 5, 1, 100, *_measures(one)),    # matches a corrected re-publication
        (DAY, 11, 5, 1, 100, *_measures(one)),    # equal on both sides
        (DAY, 12, 5, 1, 100, *_measures(one)),    # two warehouse rows: not compared
        (DAY, 12, 5, 1, 100, *_measures(two)),
        (DAY, 13, 5, 1, None, *_measures(None)),  # null class and null measure on both sides
        (DAY, 14, 5, 1, 100, *_measures(one)),    # two different records in the latest publication
        (DAY, 15, 5, 1, 100, *_measures(None)),   # measure absent in the warehouse only
    ]
    right = [
        (DAY, 10, 5, 1, 100, t1, *_measures(one)),
        (DAY, 10, 5, 1, 100, t2, *_measures(two)),
        (DAY, 11, 5, 1, 100, t1, *_measures(one)),
        (DAY, 11, 5, 1, 100, t1, *_measures(one)),  # exact repeat
        (DAY, 12, 5, 1, 100, t1, *_measures(one)),
        (DAY, 13, 5, 1, None, None, *_measures(None)),
        (DAY, 14, 5, 1, 100, t1, *_measures(one)),
        (DAY, 14, 5, 1, 100, t1, *_measures(two)),
        (DAY, 15, 5, 1, 100, t1, *_measures(one)),
    ]
    w, f = _frames(spark, left, right)
    got = {(r["codigo_negocio"], r["publicada"], r["medidas_distintas"]) for r in measure_differences(w, f).collect()}
    first = presets.FEED_MEASURES[0]
    assert got == {(10, t2, first), (15, t1, first)}
