"""Missing dates in each fund's daily history.

Every fund should report on every calendar day between its first and last
report.  The work is done on the distinct (fund, date) pairs, which a map-side
partial aggregation produces however many rows a fund has; each fund then holds
at most one row per day of its span.  Holes are found with ``lead`` over the
fund's dates and expanded with ``sequence``, so no funds-by-dates grid is built.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.functions.dates import stamp_run
from concilia.plans.reconcile import TYPED_FEED_SQL, feed_side
from concilia.plans.warehouse import WIDE_REPORT_SQL, build_wide_report
from concilia.session import stored, window_folder
from concilia.sources.delimited import write_delimited


def series_pairs(df: DataFrame, series: str, date: str) -> DataFrame:
    """Distinct (series, date) pairs with neither null."""
    return df.select(series, date).where(F.col(series).isNotNull() & F.col(date).isNotNull()).distinct()


def spans_and_holes(pairs: DataFrame, series: str, date: str) -> DataFrame:
    """Per pair: the series' first and last date, distinct dates, and the next date of the series."""
    whole = Window.partitionBy(series)
    ordered = Window.partitionBy(series).orderBy(date)
    return pairs.select(
        series, date,
        F.min(date).over(whole).alias("fecha_minima"),
        F.max(date).over(whole).alias("fecha_maxima"),
        F.count(F.lit(1)).over(whole).alias("cantidad"),
        F.lead(date).over(ordered).alias("__next"),
    )


def calendar_gaps(df: DataFrame, series: str, date: str) -> DataFrame:
    """One row per (series, calendar day inside its span) on which the series has no row.

    Columns: ``series``, fecha_minima, fecha_maxima, cantidad, r_teoricos,
    diferencia, fecha.  Each series has exactly ``diferencia`` rows.
    """
    s = spans_and_holes(series_pairs(df, series, date), series, date)
    holes = s.where(F.datediff("__next", date) > 1)
    return holes.select(
        series, "fecha_minima", "fecha_maxima", "cantidad",
        (F.datediff("fecha_maxima", "fecha_minima") + 1).cast("long").alias("r_teoricos"),
        ((F.datediff("fecha_maxima", "fecha_minima") + 1) - F.col("cantidad")).cast("long").alias("diferencia"),
        F.explode(F.sequence(F.date_add(date, 1), F.date_sub("__next", 1))).alias("fecha"),
    )


def observed_gaps(df: DataFrame, series: str, date: str) -> DataFrame:
    """Calendar gaps kept only on dates on which some series has a row.

    The observed dates are at most one per calendar day of the data's range,
    so they are broadcast.
    """
    observed = df.select(F.col(date).alias("fecha")).where(F.col("fecha").isNotNull()).distinct()
    return calendar_gaps(df, series, date).join(F.broadcast(observed), "fecha", "left_semi")


def gap_report(gaps: DataFrame, series: str = "codigo_neg", fund_copy: str = "codigo_negocio") -> DataFrame:
    """The gap file's columns, stamped with one processing time for the whole run."""
    return stamp_run(gaps.select(
        series, "fecha_minima", "fecha_maxima", "cantidad", "r_teoricos", "diferencia",
        F.lit(True).alias("validacion"), "fecha", F.col(series).alias(fund_copy)))


def series_completeness(df: DataFrame, series: str, date: str) -> DataFrame:
    """Per series: first and last date, distinct dates, expected days between them and the shortfall."""
    pairs = series_pairs(df, series, date)
    spans = pairs.groupBy(series).agg(F.min(date).alias("fecha_minima"), F.max(date).alias("fecha_maxima"),
                                      F.count(F.lit(1)).alias("cantidad"))
    expected = (F.datediff("fecha_maxima", "fecha_minima") + 1).cast("long")
    return spans.select(series, "fecha_minima", "fecha_maxima", "cantidad", expected.alias("r_teoricos"),
                        (expected - F.col("cantidad")).alias("diferencia"))


def presence_matrix(df: DataFrame, series: str, date: str) -> DataFrame:
    """Every series against every date on which any series has a row, with whether it has one.

    The result has (series x observed dates) rows by definition; the observed
    dates are bounded by the calendar days of the data's range and broadcast.
    """
    pairs = series_pairs(df, series, date)
    dates = pairs.agg(F.array_sort(F.collect_set(date)).alias("__all"))
    own = pairs.groupBy(series).agg(F.collect_set(date).alias("__own"))
    days = F.transform("__all", lambda day: F.struct(day.alias("fecha"), F.array_contains(F.col("__own"), day).alias("presente")))
    # One row of dates meets every series; the grid is made in place and never shuffled.
    return own.crossJoin(F.broadcast(dates)).select(series, F.inline(days))


def missing_days(df: DataFrame, date: str) -> DataFrame:
    """Calendar days between a table's first and last date on which it has no row."""
    dates = df.select(F.col(date).alias("fecha")).where(F.col("fecha").isNotNull()).distinct()
    span = dates.agg(F.min("fecha").alias("__lo"), F.max("fecha").alias("__hi")).where(F.col("__lo").isNotNull())
    days = span.select(F.explode(F.sequence("__lo", "__hi")).alias("fecha"))
    return days.join(dates, "fecha", "left_anti")


# --- jobs over a folder of tables -------------------------------------------------------------


def date_gaps_observed(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Each fund's missing report dates inside its span, among dates on which any fund reported.

    Every row carries the run's processing time; the gap file is written pipe-separated.
    """
    w = build_wide_report(spark, data_dir, start, end)
    result = stored(gap_report(observed_gaps(w, "codigo_neg", "fecha_corte")), "gaps")
    write_delimited(result, os.path.join(window_folder(spark, start, end, output_dir), "missing_dates"))
    return result


def date_gaps_calendar(spark: SparkSession, data_dir: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Every calendar day missing inside each fund's warehouse span."""
    w = build_wide_report(spark, data_dir, start, end)
    return gap_report(calendar_gaps(w, "codigo_neg", "fecha_corte"))


def series_completeness_job(spark: SparkSession, data_dir: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """First and last date, days present, days expected and shortfall per warehouse fund."""
    return series_completeness(build_wide_report(spark, data_dir, start, end), "codigo_neg", "fecha_corte")


def presence_matrix_job(spark: SparkSession, data_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Warehouse funds against observed dates, marked present or absent."""
    return presence_matrix(build_wide_report(spark, data_dir, start, end), "codigo_neg", "fecha_corte")


def feed_date_gaps(spark: SparkSession, data_dir: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Every calendar day missing inside each fund's span on the feed side."""
    g = calendar_gaps(feed_side(spark, data_dir, start, end), "codigo_negocio", "fecha_corte")
    return g.select("codigo_negocio", "fecha", "fecha_minima", "fecha_maxima")


def global_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days on which a whole side has no report rows, between its first and last date."""
    w = missing_days(build_wide_report(spark, data_dir), "fecha_corte").select(F.lit("bodega").alias("lado"), "fecha")
    f = missing_days(feed_side(spark, data_dir), "fecha_corte").select(F.lit("feed").alias("lado"), "fecha")
    return w.unionByName(f)


# --- reference SQL (DuckDB): a grid and NOT EXISTS, unlike the library -----------------------

_W_PAIRS = f"(SELECT DISTINCT codigo_neg AS fund, fecha_corte AS d FROM ({WIDE_REPORT_SQL}))"
_F_PAIRS = f"(SELECT DISTINCT codigo_negocio AS fund, fecha_corte AS d FROM ({TYPED_FEED_SQL}))"


def _gaps_sql(pairs: str, observed_only: bool) -> str:
    axis = ("(SELECT DISTINCT d FROM p)" if observed_only else
            "(SELECT CAST(g AS DATE) AS d FROM generate_series((SELECT min(d) FROM p), (SELECT max(d) FROM p), "
            "INTERVAL 1 DAY) t(g))")
    return f"""WITH p AS {pairs},
s AS (SELECT fund, min(d) AS fecha_minima, max(d) AS fecha_maxima, COUNT(*) AS cantidad FROM p GROUP BY fund)
SELECT s.fund AS codigo_neg, s.fecha_minima, s.fecha_maxima, s.cantidad,
    CAST(s.fecha_maxima - s.fecha_minima + 1 AS BIGINT) AS r_teoricos,
    CAST(s.fecha_maxima - s.fecha_minima + 1 - s.cantidad AS BIGINT) AS diferencia,
    TRUE AS validacion, a.d AS fecha, s.fund AS codigo_negocio
FROM s JOIN {axis} a ON a.d BETWEEN s.fecha_minima AND s.fecha_maxima
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.fund = s.fund AND p.d = a.d)
"""


DATE_GAPS_OBSERVED_SQL = _gaps_sql(_W_PAIRS, True)
DATE_GAPS_CALENDAR_SQL = _gaps_sql(_W_PAIRS, False)

FEED_DATE_GAPS_SQL = f"""
SELECT codigo_neg AS codigo_negocio, fecha, fecha_minima, fecha_maxima FROM ({_gaps_sql(_F_PAIRS, False)})
"""

SERIES_COMPLETENESS_SQL = f"""
SELECT fund AS codigo_neg, min(d) AS fecha_minima, max(d) AS fecha_maxima, COUNT(*) AS cantidad,
    CAST(max(d) - min(d) + 1 AS BIGINT) AS r_teoricos, CAST(max(d) - min(d) + 1 - COUNT(*) AS BIGINT) AS diferencia
FROM {_W_PAIRS} GROUP BY fund
"""

PRESENCE_MATRIX_SQL = f"""
WITH p AS {_W_PAIRS}
SELECT f.fund AS codigo_neg, d.d AS fecha, EXISTS (SELECT 1 FROM p WHERE p.fund = f.fund AND p.d = d.d) AS presente
FROM (SELECT DISTINCT fund FROM p) f, (SELECT DISTINCT d FROM p) d
"""


def _missing_days_sql(pairs: str, side: str) -> str:
    return f"""SELECT '{side}' AS lado, CAST(g AS DATE) AS fecha
FROM generate_series((SELECT min(d) FROM {pairs}), (SELECT max(d) FROM {pairs}), INTERVAL 1 DAY) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT d FROM {pairs})"""


GLOBAL_MISSING_DATES_SQL = f"""
{_missing_days_sql(_W_PAIRS, 'bodega')}
UNION ALL
{_missing_days_sql(_F_PAIRS, 'feed')}
"""
