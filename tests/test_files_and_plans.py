"""Delimited files round-trip; plans stay in the JVM, push filters down and build no grid for gaps."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from urllib.parse import urlparse

from concilia.plans import gaps, reconcile, schedule, warehouse
from concilia.session import stored, stored_alone
from concilia.sources.delimited import read_delimited, run_folder_path, write_delimited


def test_pipe_files_round_trip(spark):
    # Made-up values chosen to stress the format: separators, quotes, blanks, accents, line breaks.
    rows = [
        ("plain", decimal.Decimal("12.500000"), dt.date(2024, 1, 2), dt.datetime(2024, 1, 4, 6, 12, 33)),
        ("a|b", decimal.Decimal("-0.000001"), None, None),
        ('say "hi"', None, dt.date(2016, 1, 1), dt.datetime(2016, 1, 1, 0, 0, 0, 123000)),
        ("  blanks kept  ", decimal.Decimal("1E+10"), dt.date(2025, 12, 31), None),
        ("PENSIONES Y CESANTÍAS S.A.  ", decimal.Decimal("0"), None, None),
        ("line one\nline two", decimal.Decimal("3"), None, None),
        (None, None, None, None),
    ]
    schema = "name string, amount decimal(38,6), day date, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    assert write_delimited(df, path)
    back = read_delimited(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n") == "name|amount|day|ts"


def test_empty_tables_can_be_skipped(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "empty")
    assert not write_delimited(spark.createDataFrame([], "a int"), path, skip_empty=True)
    assert not os.path.exists(path)


def test_run_folder_layout():
    assert run_folder_path("/r", "2024-01-17") == "/r/F-523/2024/01_Enero/17"
    assert run_folder_path("/r", "2023-09-05") == "/r/F-523/2023/09_Septiembre/05"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_plans(spark, small_dir):
    for df in [warehouse.build_wide_report(spark, small_dir), reconcile.reconcile_counts_job(spark, small_dir),
               reconcile.missing_from_warehouse(spark, small_dir), gaps.date_gaps_observed(spark, small_dir),
               schedule.late_feed_rows(spark, small_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gap_search_builds_no_grid(spark, small_dir):
    for df in [gaps.date_gaps_observed(spark, small_dir), gaps.date_gaps_calendar(spark, small_dir),
               gaps.feed_date_gaps(spark, small_dir)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_reaches_the_fact_scan(spark, small_dir):
    df = warehouse.build_wide_report(spark, small_dir, "2024-01-13", "2024-01-15")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "tie_id" in plan and ">=" in plan
    text = _plan(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(tie_id" in text


def test_dimension_joins_do_not_shuffle_the_fact_table(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(warehouse.build_wide_report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan


def test_only_bounded_tables_are_broadcast_by_hint(spark, small_dir):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = _plan(warehouse.build_wide_report(spark, small_dir))
        shifted = _plan(schedule.add_business_days_job(spark, small_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # Dimensions that grow with the data are joined by Spark's size check only: without it they shuffle.
    assert "BroadcastHashJoin" not in report and "SortMergeJoin" in report
    # The business calendar (one row per day of its range) is broadcast whatever the threshold.
    assert "BroadcastHashJoin" in shifted


def test_stored_alone_removes_the_tables_stored_on_its_way(spark):
    steps = []

    def build():
        steps.append(stored(spark.range(5), "step"))
        return steps[0].where("id > 2")

    earlier = stored(spark.range(2), "earlier")
    files = earlier.inputFiles()
    result = stored_alone(spark, "result", build)
    assert sorted(r.id for r in result.collect()) == [3, 4]
    assert earlier.inputFiles() == files and earlier.count() == 2
    assert not any(os.path.exists(urlparse(f).path) for f in steps[0].inputFiles())
