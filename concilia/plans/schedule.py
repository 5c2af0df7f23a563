"""Business days, audit windows and run schedules.

Every job here joins a table of dates to the business calendar, which is built
from the holiday table and broadcast: it has one row per day of its range,
so its size is fixed by the range and not by the data.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.dates import month_label, day_label, run_folder
from concilia.operators.calendar import (add_business_days, business_calendar, cutoff_window,
                                         flag_business_days, run_window, split_by_year, statutory_holidays,
                                         subtract_business_days)
from concilia.sources.feed import typed_feed
from concilia.sources.tables import read_table


@functools.lru_cache(maxsize=1)
def ruled_holidays(application: str) -> frozenset[_dt.date]:
    """Statutory holidays of every year that the calendar covers (a few thousand dates), worked out once per Spark application."""
    spark = SparkSession.active()
    years = int(presets.DATED_FROM[:4]), int(presets.DATED_TO[:4])
    return frozenset(r["fecha"] for r in statutory_holidays(spark, *years).select("fecha").collect())


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business calendar from 1984 to 2100, as a small table of its own that plans can join any number of times.

    Holidays come from the table in ``data_dir`` for the years it covers and from the statutory rules for all others.
    """
    listed = {r["fecha"] for r in read_table(spark, data_dir, "festivos").select("fecha").dropna().distinct().collect()}
    covered = {d.year for d in listed}
    holidays = listed | {d for d in ruled_holidays(spark.sparkContext.applicationId) if d.year not in covered}
    dates = spark.createDataFrame([(d,) for d in sorted(holidays)], "fecha date")
    return spark.createDataFrame(business_calendar(spark, dates, presets.DATED_FROM, presets.DATED_TO).toArrow())


def business_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of 2015-2026: fecha, es_habil and the running business-day ordinal."""
    return business_calendar(spark, read_table(spark, data_dir, "festivos"))


def flag_business_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the warehouse calendar with its weekday (Monday 0) and business-day flag."""
    days = read_table(spark, data_dir, "tiempo").select("tie_id", "fecha")
    out = flag_business_days(days, "fecha", calendar(spark, data_dir))
    return out.select("tie_id", "fecha", F.weekday("fecha").alias("dia_semana"), "es_habil")


def add_business_days_job(spark: SparkSession, data_dir: str, last_day: str = "2026-11-30") -> DataFrame:
    """Each warehouse day up to ``last_day`` moved forward by n = tie_id mod 11 business days."""
    days = (read_table(spark, data_dir, "tiempo").where(F.col("fecha") <= F.lit(last_day).cast("date"))
            .select("tie_id", "fecha", (F.col("tie_id") % 11).cast("int").alias("n")))
    return add_business_days(days, "fecha", "n", calendar(spark, data_dir)).select("tie_id", "fecha", "n", "resultado")


def subtract_business_days_job(spark: SparkSession, data_dir: str, first_day: str = "2015-02-01") -> DataFrame:
    """For each warehouse day from ``first_day``, the n-th business day before it, n = tie_id mod 11 + 1."""
    days = (read_table(spark, data_dir, "tiempo").where(F.col("fecha") >= F.lit(first_day).cast("date"))
            .select("tie_id", "fecha", (F.col("tie_id") % 11 + 1).cast("int").alias("n")))
    return subtract_business_days(days, "fecha", "n", calendar(spark, data_dir)).select(
        "tie_id", "fecha", "n", "resultado")


def run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct run dates of the run log."""
    return read_table(spark, data_dir, "ejecuciones").select(F.to_date("run_ts").alias("fecha_ejecucion")).distinct()


def cutoff_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged run date, the cut-off dates a daily audit on that date covers."""
    out = cutoff_window(run_dates(spark, data_dir), "fecha_ejecucion", calendar(spark, data_dir))
    return out.select("fecha_ejecucion", "inicio", "fin")


def schedule(runs: DataFrame, cal: DataFrame) -> DataFrame:
    """Each run row labelled with its audit: 'daily' window, 'full' history, or 'skip'."""
    dated = runs.select("run_id", F.to_date("run_ts").alias("fecha_ejecucion"))
    return run_window(dated, "fecha_ejecucion", cal).select("run_id", "fecha_ejecucion", "modo", "inicio", "fin")


def run_schedule_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged run with what it audits."""
    return schedule(read_table(spark, data_dir, "ejecuciones"), calendar(spark, data_dir))


def extraction_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year extraction pieces of every full-history run."""
    full = (run_schedule_windows(spark, data_dir).where(F.col("modo") == "full")
            .select("fecha_ejecucion", "inicio", "fin").distinct())
    return split_by_year(full, "inicio", "fin").select("fecha_ejecucion", "periodo_inicio", "periodo_fin")


def run_folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output folder of each run date: year, month label, two-digit day and the relative path."""
    d = run_dates(spark, data_dir)
    return d.select("fecha_ejecucion", F.year("fecha_ejecucion").alias("anho"),
                    month_label("fecha_ejecucion").alias("mes_etiqueta"), day_label("fecha_ejecucion").alias("dia"),
                    run_folder("fecha_ejecucion").alias("carpeta"))


def unaudited_cutoff_dates(spark: SparkSession, data_dir: str,
                           history_start: str = presets.HISTORY_START) -> DataFrame:
    """Cut-off dates from ``history_start`` to the last daily window's end that no daily run audited."""
    daily = run_schedule_windows(spark, data_dir).where(F.col("modo") == "daily").select("inicio", "fin").distinct()
    covered = daily.select(F.explode(F.sequence("inicio", "fin")).alias("fecha")).distinct()
    span = daily.agg(F.max("fin").alias("__last")).where(F.col("__last") >= F.lit(history_start).cast("date"))
    days = span.select(F.explode(F.sequence(F.lit(history_start).cast("date"), F.col("__last"))).alias("fecha"))
    return days.join(covered, "fecha", "left_anti")


def weekdays_before(date: Column) -> Column:
    """Number of days from Monday to Friday between Monday 1900-01-01 and a date (negative for earlier dates)."""
    days = F.datediff(date, F.lit("1900-01-01").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def add_weekdays(date: Column, n: int) -> Column:
    """The day ``n`` weekdays after a date, a weekend rolling forward first; no holidays."""
    monday = F.date_add(date, F.when(F.weekday(date) > 4, 7 - F.weekday(date)).otherwise(0))
    return F.date_add(monday, (F.lit(n) + 2 * F.floor((F.weekday(monday) + n) / 5)).cast("int"))


def late_rows(feed: DataFrame, cal: DataFrame, lag: int = 2) -> DataFrame:
    """Feed rows published on or after the business day whose daily audit covers their cut-off date.

    ``fecha_auditoria`` is the cut-off date moved forward ``lag`` business days
    (a non-business cut-off rolls forward first); ``retraso_habil`` counts the
    business days from it to the publication date.  Where a date lies outside
    the calendar, all days from Monday to Friday count as business days.
    """
    first, last = cal.agg(F.min("fecha"), F.date_sub(F.max("fecha"), 31)).first()
    known = feed.withColumn("__cut", F.when(F.col("fecha_corte").between(F.lit(first), F.lit(last)), F.col("fecha_corte")))
    audited = add_business_days(known, "__cut", F.lit(lag), cal, "__audit").withColumn(
        "fecha_auditoria", F.coalesce("__audit", add_weekdays(F.col("fecha_corte"), lag)))
    ordinals = cal.select(F.col("fecha").alias("__pub"), F.col("ordinal").alias("__pub_ord"))
    audit_ord = cal.select(F.col("fecha").alias("__aud"), F.col("ordinal").alias("__aud_ord"))
    j = (audited.withColumn("__pub_date", F.to_date("fecha_cargue"))
         .join(F.broadcast(ordinals), F.col("__pub_date") == F.col("__pub"), "left")
         .join(F.broadcast(audit_ord), F.col("fecha_auditoria") == F.col("__aud"), "left"))
    delay = F.coalesce(F.col("__pub_ord") - F.col("__aud_ord"), weekdays_before(F.col("__pub_date")) - weekdays_before(F.col("fecha_auditoria")))
    return (j.where(F.col("__pub_date") >= F.col("fecha_auditoria"))
            .select("fecha_corte", "codigo_negocio", "tipo_entidad", "codigo_entidad", "tipo_participacion",
                    "fecha_cargue", "fecha_auditoria", delay.cast("int").alias("retraso_habil")))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records only a weekly full audit can see, because they were published too late."""
    feed = typed_feed(read_table(spark, data_dir, "feed_f523"))
    return late_rows(feed, calendar(spark, data_dir))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

CALENDAR_CTE = f"""cal AS (
    SELECT fecha, es_habil,
        1 + coalesce(SUM(CAST(es_habil AS BIGINT)) OVER (ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING), 0) AS ordinal
    FROM (SELECT CAST(d AS DATE) AS fecha,
                 isodow(CAST(d AS DATE)) <= 5 AND CAST(d AS DATE) NOT IN (SELECT fecha FROM festivos) AS es_habil
          FROM generate_series(DATE '{presets.CALENDAR_START}', DATE '{presets.CALENDAR_END}', INTERVAL 1 DAY) g(d)))"""

BUSINESS_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT fecha, es_habil, ordinal FROM cal"

FLAG_BUSINESS_DAYS_SQL = f"""WITH {CALENDAR_CTE}
SELECT t.tie_id, t.fecha, CAST(isodow(t.fecha) - 1 AS INTEGER) AS dia_semana, c.es_habil
FROM tiempo t JOIN cal c ON c.fecha = t.fecha
"""

ADD_BUSINESS_DAYS_SQL = f"""WITH {CALENDAR_CTE}
SELECT t.tie_id, t.fecha, CAST(t.tie_id % 11 AS INTEGER) AS n, b.fecha AS resultado
FROM tiempo t JOIN cal c ON c.fecha = t.fecha
JOIN cal b ON b.es_habil AND b.ordinal = c.ordinal + t.tie_id % 11
WHERE t.fecha <= DATE '2026-11-30'
"""

SUBTRACT_BUSINESS_DAYS_SQL = f"""WITH {CALENDAR_CTE}
SELECT t.tie_id, t.fecha, CAST(t.tie_id % 11 + 1 AS INTEGER) AS n, b.fecha AS resultado
FROM tiempo t JOIN cal c ON c.fecha = t.fecha
JOIN cal b ON b.es_habil AND b.ordinal = c.ordinal - (t.tie_id % 11 + 1)
WHERE t.fecha >= DATE '2015-02-01'
"""

CUTOFF_WINDOW_SQL = f"""WITH {CALENDAR_CTE}
SELECT r.t AS fecha_ejecucion, CAST(b3.fecha + 1 AS DATE) AS inicio, b2.fecha AS fin
FROM (SELECT DISTINCT CAST(run_ts AS DATE) AS t FROM ejecuciones) r
JOIN cal c ON c.fecha = r.t
JOIN cal b2 ON b2.es_habil AND b2.ordinal = c.ordinal - 2
JOIN cal b3 ON b3.es_habil AND b3.ordinal = c.ordinal - 3
"""

RUN_SCHEDULE_WINDOWS_SQL = f"""WITH {CALENDAR_CTE}
SELECT r.run_id, r.t AS fecha_ejecucion,
    CASE WHEN NOT c.es_habil THEN 'skip' WHEN isodow(r.t) = 5 THEN 'full' ELSE 'daily' END AS modo,
    CASE WHEN NOT c.es_habil THEN NULL WHEN isodow(r.t) = 5 THEN DATE '{presets.HISTORY_START}'
         ELSE CAST(b3.fecha + 1 AS DATE) END AS inicio,
    CASE WHEN c.es_habil THEN b2.fecha END AS fin
FROM (SELECT run_id, CAST(run_ts AS DATE) AS t FROM ejecuciones) r
JOIN cal c ON c.fecha = r.t
LEFT JOIN cal b2 ON b2.es_habil AND b2.ordinal = c.ordinal - 2
LEFT JOIN cal b3 ON b3.es_habil AND b3.ordinal = c.ordinal - 3
"""

EXTRACTION_PERIODS_SQL = f"""
SELECT fecha_ejecucion, greatest(inicio, make_date(CAST(y AS INTEGER), 1, 1)) AS periodo_inicio,
    least(fin, make_date(CAST(y AS INTEGER), 12, 31)) AS periodo_fin
FROM (SELECT DISTINCT fecha_ejecucion, inicio, fin FROM ({RUN_SCHEDULE_WINDOWS_SQL}) WHERE modo = 'full'
      AND inicio <= fin) w,
     generate_series(year(inicio), year(fin)) s(y)
"""

RUN_FOLDER_PATHS_SQL = """
SELECT t AS fecha_ejecucion, CAST(year(t) AS INTEGER) AS anho,
    lpad(CAST(month(t) AS VARCHAR), 2, '0') || '_' ||
      ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre',
       'Diciembre'][month(t)] AS mes_etiqueta,
    lpad(CAST(day(t) AS VARCHAR), 2, '0') AS dia,
    'F-523/' || CAST(year(t) AS VARCHAR) || '/' || lpad(CAST(month(t) AS VARCHAR), 2, '0') || '_' ||
      ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre',
       'Diciembre'][month(t)] || '/' || lpad(CAST(day(t) AS VARCHAR), 2, '0') AS carpeta
FROM (SELECT DISTINCT CAST(run_ts AS DATE) AS t FROM ejecuciones)
"""

UNAUDITED_CUTOFF_DATES_SQL = f"""
WITH w AS (SELECT inicio, fin FROM ({RUN_SCHEDULE_WINDOWS_SQL}) WHERE modo = 'daily')
SELECT CAST(d AS DATE) AS fecha
FROM generate_series(DATE '{presets.HISTORY_START}', (SELECT max(fin) FROM w), INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM w WHERE CAST(d AS DATE) BETWEEN w.inicio AND w.fin)
"""


def late_feed_rows_sql(typed_feed_sql: str) -> str:
    """Reference SQL of :func:`late_feed_rows` over the typed feed query."""
    return f"""WITH {CALENDAR_CTE}, f AS ({typed_feed_sql})
SELECT f.fecha_corte, f.codigo_negocio, f.tipo_entidad, f.codigo_entidad, f.tipo_participacion, f.fecha_cargue,
    a.fecha AS fecha_auditoria, CAST(p.ordinal - a.ordinal AS INTEGER) AS retraso_habil
FROM f JOIN cal c ON c.fecha = f.fecha_corte
JOIN cal a ON a.es_habil AND a.ordinal = c.ordinal + 2
JOIN cal p ON p.fecha = CAST(f.fecha_cargue AS DATE)
WHERE CAST(f.fecha_cargue AS DATE) >= a.fecha
"""
