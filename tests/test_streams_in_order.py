"""Feed records arriving over several files, in publication order, with a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck
from frames import diff_rows
from concilia.plans import reconcile, schedule
from concilia.sources.tables import read_table
from concilia.streaming import feed_stream


def _land(spark, small_dir, landing, part, parts):
    """Publishes one slice of the feed (by publication order) as one file in the landing folder."""
    raw = read_table(spark, small_dir, "feed_f523")
    ranked = raw.withColumn("__slice", F.ntile(parts).over(Window.orderBy("fecha_cargue", *raw.columns)))
    piece = ranked.where(F.col("__slice") == part + 1).drop("__slice")
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"slice={part}"))


def test_streams_resume_and_end_at_the_batch_results(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(landing, "slice=*", "*.parquet")
    con = duck(small_dir)
    jobs = [(feed_stream.feed_stream_counts, reconcile.COUNT_BY_KEY_FEED_SQL),
            (feed_stream.feed_stream_reconcile, reconcile.RECONCILE_COUNTS_SQL),
            (feed_stream.feed_stream_late_rows, schedule.late_feed_rows_sql(reconcile.TYPED_FEED_SQL)),
            (feed_stream.feed_stream_ingest, reconcile.TYPED_FEED_SQL)]
    for part in range(2):
        _land(spark, small_dir, landing, part, 4)
    for job, _ in jobs:
        job(spark, small_dir, out, source)
    for part in range(2, 4):
        _land(spark, small_dir, landing, part, 4)
    for job, sql in jobs:
        problem = diff_rows(job(spark, small_dir, out, source).collect(), con.execute(sql).fetchall())
        assert not problem, f"{job.__name__}: {problem}"


def test_verdicts_follow_a_growing_warehouse(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = feed_stream.warehouse_side
    monkeypatch.setattr(feed_stream, "warehouse_side", lambda *a: full(*a).limit(0))
    feed_stream.feed_stream_reconcile(spark, small_dir, out).count()
    monkeypatch.setattr(feed_stream, "warehouse_side", full)
    problem = diff_rows(feed_stream.feed_stream_reconcile(spark, small_dir, out).collect(),
                        duck(small_dir).execute(reconcile.RECONCILE_COUNTS_SQL).fetchall())
    assert not problem, problem


def test_snapshots_replace_the_batches_they_cover(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "counts")
    write = feed_stream._upsert_by_batch(table)

    def batch(number, *rows):
        write(spark.createDataFrame([(dt.date(2024, 1, 1), k, n) for k, n in rows], "fecha_corte date, codigo_negocio long, cantidad long"), number)

    def current():
        return {r.codigo_negocio: r.cantidad for r in feed_stream.current_counts(spark, table).collect()}
    assert current() == {}
    batch(0, (1, 1), (2, 1))
    batch(1, (1, 5))
    feed_stream.fold_changelog(spark, table, feed_stream.COUNTS_SCHEMA, feed_stream.COUNT_KEYS, every=2)
    assert feed_stream.newest_snapshot(spark, table)[0] == 1 and current() == {1: 5, 2: 1}
    batch(2, (2, 7), (3, 1))
    assert current() == {1: 5, 2: 7, 3: 1}
    # A snapshot that was cut short has no success mark and does not count.
    os.makedirs(f"{table}_snapshots/2")
    assert current() == {1: 5, 2: 7, 3: 1}
