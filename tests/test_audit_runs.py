"""Audit runs: windows, written files, summaries read back, reruns, and the alert decision."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from concilia.plans import audit, gaps, reconcile, schedule
from concilia.session import stored
from concilia.sources.delimited import write_delimited


def _window_figures(data_dir: str, start: str, end: str) -> dict:
    con = duck(data_dir)
    cut = f"WHERE fecha_corte BETWEEN DATE '{start}' AND DATE '{end}'"
    diff = con.execute(f"SELECT COUNT(*) FROM ({reconcile.RECONCILE_COUNTS_SQL}) {cut} AND bool = 1").fetchall()
    # Gated missing rows depend on the counts inside the window only, so filtering whole-table results by
    # date is exact: every key lies entirely inside or outside the window.
    mfw = con.execute(f"SELECT COUNT(*) FROM ({reconcile.MISSING_FROM_WAREHOUSE_SQL}) {cut}").fetchall()
    mff = con.execute(f"SELECT COUNT(*) FROM ({reconcile.MISSING_FROM_FEED_SQL}) {cut}").fetchall()
    return {"Cantidad de dias con Diferencia": diff[0][0], "No Registrados en TeraData": mfw[0][0],
            "No Registrados en Datos Abiertos": mff[0][0]}


def test_daily_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = audit.daily_reconciliation(spark, small_dir, "2024-01-17", out).collect()
    assert {r.observacion: r.cantidad for r in rows} == _window_figures(small_dir, "2024-01-13", "2024-01-15")
    for r in rows:
        assert (r.ruta is None) == (r.cantidad == 0)
        if r.ruta:
            assert os.path.isdir(r.ruta)
    assert os.path.isdir(os.path.join(out, "F-523", "2024", "01_Enero", "17", "summary"))
    again = audit.daily_reconciliation(spark, small_dir, "2024-01-17", out).collect()
    assert sorted(again) == sorted(rows)


def test_full_run_writes_gaps_and_reads_years(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {r.nombre: r for r in audit.publish_run_outputs(spark, small_dir, "2024-01-26", out).collect()}
    assert set(manifest) == {"surplus", "missing_from_warehouse", "missing_from_feed", "summary", "gaps"}
    assert manifest["summary"].escrito and manifest["gaps"].escrito
    for r in manifest.values():
        assert r.escrito == (r.ruta is not None)
        assert r.escrito or r.filas == 0 or r.nombre == "surplus"
    summary = {r.observacion: r.cantidad for r in
               audit.full_history_audit(spark, small_dir, "2024-01-26", out).collect()}
    assert summary == _window_figures(small_dir, "2016-01-01", "2024-01-24")
    assert summary["No Registrados en TeraData"] == manifest["missing_from_warehouse"].filas


def test_non_business_days_write_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert audit.daily_reconciliation(spark, small_dir, "2024-01-08", out).count() == 0
    assert audit.full_history_audit(spark, small_dir, "2024-01-17", out).count() == 0
    assert audit.run_alert_decision(spark, small_dir, "2024-01-13", out).count() == 0
    assert os.listdir(out) == []


def test_alert_decision_reads_the_summary(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = audit.run_alert_decision(spark, small_dir, "2024-01-26", out).first()
    figures = _window_figures(small_dir, "2016-01-01", "2024-01-24")
    assert row.llaves_con_diferencia == figures["Cantidad de dias con Diferencia"]
    assert row.faltan_en_bodega == figures["No Registrados en TeraData"]
    assert row.limpio == (row.llaves_con_diferencia == 0)


def test_whole_range_summary(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.observacion: r.cantidad for r in audit.run_summary(spark, small_dir, output_dir=out).collect()}
    assert got == _window_figures(small_dir, "1900-01-01", "2100-12-31")


def test_written_files_read_back_unchanged(spark, small_dir):
    from concilia.sources.delimited import read_delimited

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {r.nombre: r for r in audit.publish_run_outputs(spark, small_dir, "2024-01-26", out).collect()}
    w, f = audit.read_sides(spark, small_dir, "2016-01-01", "2024-01-24", by_year=False)
    expected = {
        "missing_from_warehouse": reconcile.missing_rows(f, reconcile.F_SIDE, reconcile.unmatched_identities(
            *reconcile.tallies(w, f), "right", gated=True)).select(*reconcile.TYPED_FEED_COLUMNS),
        "missing_from_feed": reconcile.missing_rows(w, reconcile.W_SIDE, reconcile.unmatched_identities(
            *reconcile.tallies(w, f), "left", gated=True)).select(*reconcile.NORMALIZED_COLUMNS),
    }
    for name, rows in expected.items():
        if not manifest[name].escrito:
            continue
        back = read_delimited(spark, manifest[name].ruta, rows.schema)
        assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_sorted_export_keeps_its_order_across_part_files(spark, small_dir):
    import glob

    from concilia.plans import warehouse
    from concilia.sources.delimited import read_delimited

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = warehouse.report_export_sorted(spark, small_dir, output_dir=out)
    parts = sorted(glob.glob(os.path.join(out, "exports", "wide_report_sorted", "part-*.csv")))
    keys = []
    for part in parts:
        for r in read_delimited(spark, part, ordered.schema).collect():
            keys.append((r.fecha_corte, r.tipo_entidad, r.nombre_tipo_entidad or "", r.codigo_entidad,
                         -1 if r.tipo_patrimonio is None else r.tipo_patrimonio))
    assert len(keys) == ordered.count() and keys == sorted(keys)


def test_command_line_audit(spark, small_dir, capsys):
    from concilia.__main__ import main

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["audit", "--data-dir", small_dir, "--run-date", "2024-01-17", "--output-dir", out]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("summary|3|True|") for line in printed)
    assert main(["audit", "--data-dir", small_dir, "--run-date", "2024-01-13", "--output-dir", out]) == 0


def test_a_rerun_replaces_the_days_outputs(spark, small_dir):
    from concilia.sources.delimited import run_folder_path

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    audit.daily_reconciliation(spark, small_dir, "2024-01-17", out).collect()
    day = run_folder_path(out, "2024-01-17")
    # An output left by an earlier run of the same day and a file of another job, made up for the test.
    for name in ("no_records_feed", "other_job"):
        os.makedirs(os.path.join(day, name), exist_ok=True)
        with open(os.path.join(day, name, "part-stale.csv"), "w", encoding="utf-8") as fh:
            fh.write("stale")
    rows = audit.daily_reconciliation(spark, small_dir, "2024-01-17", out).collect()
    listed = {r.ruta for r in rows if r.ruta}
    filled = {os.path.join(day, d) for d in os.listdir(day) if any(f.startswith("part-") for f in os.listdir(os.path.join(day, d)))}
    assert filled == listed | {os.path.join(day, "summary"), os.path.join(day, "other_job")}


def test_a_failed_rerun_leaves_the_files(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = sorted(audit.daily_reconciliation(spark, small_dir, "2024-01-17", out).collect())

    def fail(*args):
        raise RuntimeError("lost")
    monkeypatch.setattr(audit, "surplus_report", fail)
    with pytest.raises(RuntimeError):
        audit.daily_reconciliation(spark, small_dir, "2024-01-17", out)
    assert sorted(audit.read_summary(spark, "2024-01-17", out).collect()) == before


def test_the_alert_needs_a_written_summary(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert audit.read_alert_decision(spark, "2024-01-17", out).count() == 0
    audit.daily_reconciliation(spark, small_dir, "2024-01-17", out)
    assert audit.read_alert_decision(spark, "2024-01-17", out).count() == 1


def test_an_output_without_rows_is_emptied(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "a int, b string"
    path = os.path.join(out, "rows")
    assert write_delimited(spark.createDataFrame([(1, "x")], schema), path, skip_empty=True)
    assert not write_delimited(spark.createDataFrame([], schema), path, skip_empty=True)
    assert not [f for f in os.listdir(path) if f.startswith("part-")]
    assert not write_delimited(spark.createDataFrame([], schema), os.path.join(out, "never"), skip_empty=True)
    assert not os.path.exists(os.path.join(out, "never"))


def test_summary_keeps_the_gap_file_of_the_same_window(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gaps.date_gaps_observed(spark, small_dir, "2024-01-01", "2024-03-31", out).count()
    files = {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".csv")}
    audit.run_summary(spark, small_dir, "2024-01-01", "2024-03-31", out).count()
    assert files and all(os.path.exists(f) for f in files)


def test_audits_after_the_holiday_table_ends(spark, small_dir):
    # 2027-01-11 is a holiday Monday by the statutory rules, so two business days before Tuesday is Thursday.
    assert audit.plan_run(spark, small_dir, "2027-01-12") == ("daily", "2027-01-07", "2027-01-07")
    feed = spark.sql("""SELECT DATE '2026-12-29' AS fecha_corte, 7L AS codigo_negocio, 1 AS tipo_entidad, 1 AS codigo_entidad,
                        101 AS tipo_participacion, TIMESTAMP '2027-01-05 06:00:00' AS fecha_cargue""")
    row = schedule.late_rows(feed, schedule.calendar(spark, small_dir)).first()
    assert str(row.fecha_auditoria) == "2026-12-31" and row.retraso_habil == 2


def test_a_full_audit_reads_the_raw_feed_once(spark, small_dir):
    _, feed = audit.read_sides(spark, small_dir, "2023-01-01", "2024-12-31", by_year=True)
    plan = feed._jdf.queryExecution().toString()
    assert "feed_f523" not in plan and "PartitionFilters: [isnotnull(anho" in plan
    stored_feed = audit.typed_by_year(spark, small_dir)
    direct = audit.read_sides(spark, small_dir, "2024-01-10", "2024-01-12", by_year=False)[1]
    assert audit.read_sides(spark, small_dir, "2024-01-10", "2024-01-12", by_year=False, feed=stored_feed)[1].exceptAll(direct).count() == 0


def test_rows_stay_in_place_when_few_are_missing(spark, monkeypatch):
    # Two sides made up for the test: 20,000 identities match and one on each side does not.
    def side(cols, names, lone):
        ids = spark.range(20_000).union(spark.range(lone, lone + 1))
        known = {cols.date: F.lit("2024-01-02").cast("date"), cols.fund: F.col("id"), cols.entity_type: F.lit(5), cols.entity_code: F.lit(1), cols.share_class: F.lit(101)}
        return ids.select(*[known.get(name, F.lit(None).cast("string")).alias(name) for name in names])

    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(audit, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    try:
        w, f = side(audit.W_SIDE, audit.NORMALIZED_COLUMNS, 30_000), side(audit.F_SIDE, audit.TYPED_FEED_COLUMNS, 40_000)
        manifest = {r["nombre"]: r["filas"] for r in audit.audit_window(spark, w, f, tempfile.mkdtemp(prefix="run-", dir="/tmp"), with_gaps=False).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert manifest["missing_from_warehouse"] == manifest["missing_from_feed"] == 1
    for name in ("missing_from_warehouse", "missing_from_feed"):
        assert "BroadcastHashJoin" in plans[name] and "SortMergeJoin" not in plans[name]
