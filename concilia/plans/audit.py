"""One audit run: pick the window from the run date, reconcile both sides, write the files.

Monday to Thursday a run audits its daily window (T-2, plus the non-business
days just before it); on Friday it audits the whole history from 2016-01-01 to
T-2, reading both sides one calendar year at a time, and also writes the gap
file; on a non-business day it does nothing.

A full audit types the raw feed once, into a table partitioned by year, and reads
the year pieces from there; stored tables can be passed instead.  Both sides and
all results are stored on the shared folder before the first report file is
replaced, so a run that fails leaves the day's earlier files as they were, and a
lost executor does not restart it.  The summary's figures come from the identity
tally (one small aggregation); rows are fetched only for the files that hold them.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concilia import presets
from concilia.operators.filters import filter_window
from concilia.operators.calendar import run_window, year_periods
from concilia.operators.reshape import union_all
from concilia.plans.gaps import gap_report, observed_gaps
from concilia.plans.reconcile import (F_SIDE, W_SIDE, label_counts, feed_side, missing_rows, surplus_report,
                                      tallies, unmatched_identities, warehouse_side)
from concilia.plans.schedule import calendar
from concilia.plans.warehouse import NORMALIZED_COLUMNS, normalize_report, wide_report_pieces
from concilia.session import output_root, run_scoped_dir, stored, window_folder
from concilia.sources.delimited import clear_output, output_exists, read_delimited, run_folder_path, write_delimited
from concilia.sources.feed import TYPED_FEED_COLUMNS, feed_in_window, typed_feed
from concilia.sources.tables import read_table

SUMMARY_SCHEMA = T.StructType([
    T.StructField("observacion", T.StringType()),
    T.StructField("cantidad", T.LongType()),
    T.StructField("ruta", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("nombre", T.StringType()),
    T.StructField("filas", T.LongType()),
    T.StructField("escrito", T.BooleanType()),
    T.StructField("ruta", T.StringType()),
])

OUTPUT_FILES = {
    "surplus": "surplus_by_date",
    "missing_from_warehouse": "no_records_warehouse",
    "missing_from_feed": "no_records_feed",
    "summary": "summary",
    "gaps": "missing_dates",
}


def plan_run(spark: SparkSession, data_dir: str, run_date: str) -> tuple[str, str | None, str | None]:
    """(mode, start, end) of the audit for ``run_date``; one row is computed and collected."""
    one = spark.createDataFrame([(_dt.date.fromisoformat(run_date),)], "fecha_ejecucion date")
    row = run_window(one, "fecha_ejecucion", calendar(spark, data_dir)).first()

    def iso(d: _dt.date | None) -> str | None:
        return d.isoformat() if d is not None else None

    return row["modo"], iso(row["inicio"]), iso(row["fin"])


def typed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed, parsed once and stored partitioned by the year of the cut-off date."""
    folder = run_scoped_dir(spark, "typed_feed")
    typed = typed_feed(read_table(spark, data_dir, "feed_f523"))
    typed.write.partitionBy("anho").parquet(folder)
    return spark.read.schema(typed.schema).parquet(folder).select(*typed.columns)


def read_sides(spark: SparkSession, data_dir: str, start: str, end: str, by_year: bool, report: DataFrame | None = None,
               feed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides over ``[start, end]``; with ``by_year`` each side is read one calendar year at a time.

    ``report`` (wide report) and ``feed`` (typed feed) are stored tables to read instead of the raw ones; with tables
    partitioned by year, only the window's years are read.
    """
    pieces = year_periods(start, end) if by_year else []
    if report is not None:
        years = F.year("fecha_corte").between(int(start[:4]), int(end[:4]))
        w = normalize_report(filter_window(report.where(years), "fecha_corte", start, end))
    elif pieces:
        w = union_all([normalize_report(piece) for piece in wide_report_pieces(spark, data_dir, pieces)])
    else:
        w = warehouse_side(spark, data_dir, start, end)
    if feed is None and not pieces:
        return w, feed_side(spark, data_dir, start, end)
    typed = feed if feed is not None else typed_by_year(spark, data_dir)
    spans = pieces or [(start, end)]
    return w, union_all([feed_in_window(typed.where(F.col("anho").between(int(lo[:4]), int(hi[:4]))), lo, hi) for lo, hi in spans])


def audit_window(spark: SparkSession, w: DataFrame, f: DataFrame, folder: str, with_gaps: bool) -> DataFrame:
    """Reconciles two sides, writes the run's files under ``folder`` and returns the manifest.

    Manifest rows (nombre, filas, escrito, ruta): the surplus file is written when some key differs (even
    header-only), each missing-row file only when it has rows, the summary always, and the gap file only when
    ``with_gaps``.  Each output replaces its own earlier version, one without rows empties it, and other files in
    ``folder`` stay.  No file is touched before all results are stored.
    """
    w, f = stored(w, "warehouse"), stored(f, "feed")
    ids, keys = tallies(w, f)
    ids, keys = stored(ids, "identities"), stored(keys, "keys")
    stats = keys.agg(
        F.count_if(F.col("n_left") != F.col("n_right")).alias("differing"),
        F.count_if(F.col("n_left") > F.col("n_right")).alias("surplus"),
        F.coalesce(F.sum(F.when(F.col("n_right") > F.col("n_left"), F.col("right_unmatched"))), F.lit(0))
        .alias("missing_wh"),
        F.coalesce(F.sum(F.when(F.col("n_left") > F.col("n_right"), F.col("left_unmatched"))), F.lit(0))
        .alias("missing_feed"),
    ).first()
    paths = {k: os.path.join(folder, v) for k, v in OUTPUT_FILES.items()}
    # Stored on their own, the few unmatched identities are known to be small: they go to the rows, which stay where they are.
    lone_f, lone_w = (stored(unmatched_identities(ids, keys, side, gated=True), "unmatched") for side in ("right", "left"))
    mfw = missing_rows(f, F_SIDE, lone_f).select(*TYPED_FEED_COLUMNS)
    mff = missing_rows(w, W_SIDE, lone_w).select(*NORMALIZED_COLUMNS)
    written = {"surplus": stats["differing"] > 0, "missing_from_warehouse": stats["missing_wh"] > 0,
               "missing_from_feed": stats["missing_feed"] > 0}
    summary = spark.createDataFrame(
        [(label, int(stats[figure]), paths[name] if written[name] else None) for label, figure, name in [
            (presets.SUMMARY_DIFFERING_KEYS, "differing", "surplus"),
            (presets.SUMMARY_MISSING_FROM_WAREHOUSE, "missing_wh", "missing_from_warehouse"),
            (presets.SUMMARY_MISSING_FROM_FEED, "missing_feed", "missing_from_feed")]], SUMMARY_SCHEMA)
    outputs = {"surplus": (surplus_report(label_counts(keys)), stats["surplus"]),
               "missing_from_warehouse": (mfw, stats["missing_wh"]), "missing_from_feed": (mff, stats["missing_feed"]),
               "summary": (summary, 3)}
    if with_gaps:
        gaps = gap_report(observed_gaps(w, W_SIDE.fund, W_SIDE.date))
        outputs["gaps"] = gaps, None
    ready = {name: stored(df, name) for name, (df, _) in outputs.items() if written.get(name, True)}
    manifest = []
    for name, (_, rows) in outputs.items():
        if name in ready:
            write_delimited(ready[name], paths[name])
        else:
            clear_output(spark, paths[name])
        rows = ready[name].count() if rows is None else rows
        manifest.append((name, int(rows), name in ready, paths[name] if name in ready else None))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def run_audit(spark: SparkSession, data_dir: str, run_date: str, output_dir: str | None = None,
              modes: tuple[str, ...] = ("daily", "full"), report: DataFrame | None = None,
              feed: DataFrame | None = None) -> DataFrame | None:
    """Runs the audit for ``run_date`` when its mode is in ``modes``; returns the manifest or None.

    ``report`` and ``feed`` are stored tables to audit, as for ``read_sides``.
    """
    mode, start, end = plan_run(spark, data_dir, run_date)
    if mode not in modes:
        return None
    w, f = read_sides(spark, data_dir, start, end, by_year=(mode == "full"), report=report, feed=feed)
    folder = run_folder_path(output_root(spark, output_dir), run_date)
    return audit_window(spark, w, f, folder, with_gaps=(mode == "full"))


def read_summary(spark: SparkSession, run_date: str, output_dir: str | None = None) -> DataFrame:
    """The summary that the audit of ``run_date`` wrote; no rows when there is none."""
    path = os.path.join(run_folder_path(output_root(spark, output_dir), run_date), OUTPUT_FILES["summary"])
    return read_delimited(spark, path, SUMMARY_SCHEMA) if output_exists(spark, path) else spark.createDataFrame([], SUMMARY_SCHEMA)


def _summary_of(spark: SparkSession, manifest: DataFrame | None, output_dir: str | None,
                run_date: str) -> DataFrame:
    return spark.createDataFrame([], SUMMARY_SCHEMA) if manifest is None else read_summary(spark, run_date, output_dir)


def daily_reconciliation(spark: SparkSession, data_dir: str, run_date: str = "2024-01-17",
                         output_dir: str | None = None) -> DataFrame:
    """The Monday-to-Thursday audit of ``run_date``; returns the written summary (no rows on other days)."""
    manifest = run_audit(spark, data_dir, run_date, output_dir, modes=("daily",))
    return _summary_of(spark, manifest, output_dir, run_date)


def full_history_audit(spark: SparkSession, data_dir: str, run_date: str = "2024-01-26",
                       output_dir: str | None = None) -> DataFrame:
    """The Friday audit of the whole history up to T-2; returns the written summary (no rows on other days)."""
    manifest = run_audit(spark, data_dir, run_date, output_dir, modes=("full",))
    return _summary_of(spark, manifest, output_dir, run_date)


def publish_run_outputs(spark: SparkSession, data_dir: str, run_date: str = "2024-01-17",
                        output_dir: str | None = None) -> DataFrame:
    """Runs the audit for ``run_date`` and reports each output: rows, whether written, and where."""
    manifest = run_audit(spark, data_dir, run_date, output_dir)
    return manifest if manifest is not None else spark.createDataFrame([], MANIFEST_SCHEMA)


def alert_decision(summary: DataFrame, run_date: str) -> DataFrame:
    """One row from a run's summary: its three figures and whether the run is clean."""
    pick = (lambda label: F.max(F.when(F.col("observacion") == label, F.col("cantidad"))))
    agg = summary.agg(pick(presets.SUMMARY_DIFFERING_KEYS).alias("llaves_con_diferencia"),
                      pick(presets.SUMMARY_MISSING_FROM_WAREHOUSE).alias("faltan_en_bodega"),
                      pick(presets.SUMMARY_MISSING_FROM_FEED).alias("faltan_en_feed"),
                      F.count(F.lit(1)).alias("__rows"))
    return agg.where(F.col("__rows") > 0).select(
        F.lit(run_date).cast("date").alias("fecha_ejecucion"), "llaves_con_diferencia", "faltan_en_bodega",
        "faltan_en_feed", (F.col("llaves_con_diferencia") == 0).alias("limpio"))


def read_alert_decision(spark: SparkSession, run_date: str, output_dir: str | None = None) -> DataFrame:
    """Decides from the written summary of ``run_date`` whether it needs an alert; no row without a summary."""
    return alert_decision(read_summary(spark, run_date, output_dir), run_date)


def run_alert_decision(spark: SparkSession, data_dir: str, run_date: str = "2024-01-17",
                       output_dir: str | None = None) -> DataFrame:
    """Audits ``run_date``, then decides from the summary it wrote whether it needs an alert."""
    run_audit(spark, data_dir, run_date, output_dir)
    return read_alert_decision(spark, run_date, output_dir)


def run_summary(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                output_dir: str | None = None) -> DataFrame:
    """The three-row summary of an audit over ``[start, end]`` (default: all dates); files are written too."""
    w, f = warehouse_side(spark, data_dir, start, end), feed_side(spark, data_dir, start, end)
    folder = window_folder(spark, start, end, output_dir)
    audit_window(spark, w, f, folder, with_gaps=False)
    return read_delimited(spark, os.path.join(folder, OUTPUT_FILES["summary"]), SUMMARY_SCHEMA)
