"""Market figures, outliers, records to publish and silent funds against SQL, and a stream stopped on its way."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck
from frames import diff_rows
from concilia.functions.dates import format_date
from concilia.plans import market, publication, reconcile
from concilia.sources.delimited import write_delimited
from concilia.sources.tables import read_table
from concilia.streaming import silence


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check(df, data_dir, sql):
    rel = duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    problem = diff_rows(df.collect(), rel.fetchall())
    assert not problem, problem


def test_monthly_market_report(spark, data_dir):
    check(market.monthly_market_report(spark, data_dir), data_dir, market.MONTHLY_MARKET_REPORT_SQL)


def test_outliers(spark, data_dir):
    check(market.measure_outliers(spark, data_dir), data_dir, market.MEASURE_OUTLIERS_SQL)


def test_outliers_do_not_depend_on_batches(spark, small_dir):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check(market.measure_outliers(spark, small_dir), small_dir, market.MEASURE_OUTLIERS_SQL)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_outliers_among_many_values_a_day(spark):
    # Values made up for the test: 100 to 108 everywhere, but ten times that in three rows.
    value = F.when(F.col("id").isin(5, 70_000, 119_999), 1000).otherwise(100 + F.col("id") % 9).cast("decimal(38,6)")
    cells = spark.range(120_000).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("fecha"), F.lit(5).alias("tipo_entidad"), F.lit(1).alias("codigo_entidad"),
        F.lit(7).cast("decimal(38,6)").alias("codigo_neg"), F.lit(None).cast("decimal(38,6)").alias("tipo_participa"), F.col("id").cast("int").alias("nivel4"), value.alias("vlr_unid"))
    found = market.unit_value_outliers(cells)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["nivel4"], r["mediana"], r["desviacion"]) for r in found.collect()) == [(5, 104.0, 2.0), (70_000, 104.0, 2.0), (119_999, 104.0, 2.0)]


def test_published_records_close_every_gap(spark, data_dir):
    records = publication.feed_publication(spark, data_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert records.select("fecha_cargue").distinct().count() == 1
    check(records.drop("fecha_cargue"), data_dir, publication.FEED_PUBLICATION_SQL)
    feed = reconcile.typed_feed(read_table(spark, data_dir, "feed_f523").unionByName(records))
    ids, _ = reconcile.tallies(reconcile.warehouse_side(spark, data_dir), feed)
    assert ids.where("n_left > 0 and n_right = 0").isEmpty()


def test_silent_funds(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        check(silence.feed_silence(spark, data_dir, output_dir=out), data_dir, silence.FEED_SILENCE_SQL)


def test_silence_survives_a_stop(spark, small_dir):
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    raw = read_table(spark, small_dir, "feed_f523")
    # Records of one instant are split over two files on purpose.
    pieces = raw.withColumn("piece", F.ntile(4).over(Window.orderBy("fecha_cargue", *raw.columns)))
    source = os.path.join(landing, "piece=*", "*.parquet")
    for stop in ((1, 2), (3, 4)):
        for piece in stop:
            pieces.where(F.col("piece") == piece).drop("piece").coalesce(1).write.parquet(os.path.join(landing, f"piece={piece}"))
        got = silence.feed_silence(spark, small_dir, output_dir=out, source=source, max_files_per_trigger=1)
        con = duck(small_dir)
        con.execute(f"CREATE OR REPLACE VIEW feed_f523 AS SELECT * EXCLUDE (piece) FROM read_parquet('{landing}/*/*.parquet', hive_partitioning = true)")
        problem = diff_rows(got.collect(), con.execute(silence.FEED_SILENCE_SQL).fetchall())
        assert not problem, problem


def test_dates_in_both_patterns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dates")
    df = spark.sql("SELECT DATE'2024-01-02' AS d, 7 AS n UNION ALL SELECT NULL, 8")
    assert [tuple(r) for r in df.select(format_date("d"), format_date("d", "dd/MM/yyyy")).collect()] == [("2024-01-02", "02/01/2024"), (None, None)]
    write_delimited(df, path, date_pattern="dd/MM/yyyy")
    assert {r.value for r in spark.read.text(path).collect()} == {"d|n", "02/01/2024|7", "|8"}


def test_a_window_skips_records_before_parsing(spark, data_dir):
    whole = reconcile.feed_side(spark, data_dir).where("fecha_corte between date'2023-02-03' and date'2023-03-05'")
    assert not diff_rows(reconcile.feed_side(spark, data_dir, "2023-02-03", "2023-03-05").collect(), whole.collect())
