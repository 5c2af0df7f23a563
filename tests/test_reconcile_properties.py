"""Random small sides with nulls and repeats: the library agrees with a direct Python reading of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from concilia.plans import reconcile

DAYS = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
row = st.tuples(st.sampled_from(DAYS), st.sampled_from([7, 8, 9]), st.sampled_from([5, None]),
                st.sampled_from([1000, 1001]), st.sampled_from([101, 401, None]))
side = st.lists(row, max_size=14)


def brute_force(w, f):
    def key(r):
        return r[:2]

    wk, fk = Counter(map(key, w)), Counter(map(key, f))
    wi, fi = Counter(w), Counter(f)
    differing = sum(1 for k in set(wk) | set(fk) if wk[k] != fk[k])
    mfw = [r for r in f if wi[r] == 0 and fk[key(r)] > wk[key(r)]]
    mff = [r for r in w if fi[r] == 0 and wk[key(r)] > fk[key(r)]]
    mfw_all = [r for r in f if wi[r] == 0]

    def fan_out(unmatched, rows):
        return sum(1 for u in unmatched for r in rows if (r[0], r[1], r[4]) == (u[0], u[1], u[4]))

    return differing, Counter(mfw), Counter(mff), Counter(mfw_all), fan_out(mfw, f), fan_out(mff, w)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(w_rows=side, f_rows=side)
def test_reconciliation_rules(spark, w_rows, f_rows):
    schema_w = "fecha_corte date, codigo_neg long, tipo_entidad int, codigo_entidad int, tipo_participa int"
    schema_f = "fecha_corte date, codigo_negocio long, tipo_entidad int, codigo_entidad int, tipo_participacion int"
    w = spark.createDataFrame(w_rows, schema_w)
    f = spark.createDataFrame(f_rows, schema_f)
    differing, mfw, mff, mfw_all, mfw_fan, mff_fan = brute_force(w_rows, f_rows)

    counts = reconcile.reconcile_counts(w, f)
    assert counts.where("bool = 1").count() == differing
    ids, keys = reconcile.tallies(w, f)

    def rows(df, side_name, gated):
        cols = reconcile.F_SIDE if side_name == "right" else reconcile.W_SIDE
        src = f if side_name == "right" else w
        return reconcile.missing_rows(src, cols, reconcile.unmatched_identities(ids, keys, side_name, gated))

    got_mfw = rows(f, "right", True)
    assert Counter(tuple(r) for r in got_mfw.collect()) == mfw
    assert Counter(tuple(r) for r in rows(w, "left", True).collect()) == mff
    assert Counter(tuple(r) for r in rows(f, "right", False).collect()) == mfw_all
    assert reconcile.missing_rows_fan_out(f, reconcile.F_SIDE, got_mfw).count() == mfw_fan
    got_mff = rows(w, "left", True)
    assert reconcile.missing_rows_fan_out(w, reconcile.W_SIDE, got_mff).count() == mff_fan
    stats = keys.where("n_right > n_left").agg({"right_unmatched": "sum"}).first()[0] or 0
    assert stats == sum(mfw.values())
