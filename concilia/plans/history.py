"""The feed as it stood at any moment, and how long each difference between feed and warehouse stayed open.

A record is valid from its publication until the next publication of the same identity.  Runs are placed on that time
line by calendar day, so neither question pairs records with runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia import presets
from concilia.operators.timeline import place_among
from concilia.plans.backfill import audited_runs
from concilia.plans.reconcile import F_SIDE, TYPED_FEED_SQL, feed_side, warehouse_side
from concilia.plans.schedule import RUN_SCHEDULE_WINDOWS_SQL, calendar
from concilia.plans.warehouse import WIDE_REPORT_SQL
from concilia.session import output_root, stored
from concilia.sources.feed import TYPED_FEED_COLUMNS
from concilia.sources.tables import read_table

KEY = ["fecha_corte", "codigo_negocio"]


def validity(feed: DataFrame) -> DataFrame:
    """Adds ``vigente_hasta``: when a later publication of a record's identity (nulls equal) replaced it; null while valid.

    The next publication is found among the distinct times of each identity, so repeated records cost no more than one.
    """
    times = feed.select(*F_SIDE.identity, "fecha_cargue").distinct()
    following = F.lead("fecha_cargue").over(Window.partitionBy(*F_SIDE.identity).orderBy("fecha_cargue"))
    spans = times.withColumn("vigente_hasta", following).where(F.col("vigente_hasta").isNotNull())
    on = [*F_SIDE.identity, "fecha_cargue"]
    return (feed.join(spans.select(*[F.col(c).alias(f"__{c}") for c in on], "vigente_hasta"), [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in on], "left")
            .select(*feed.columns, "vigente_hasta"))


def seen_by_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds how many runs saw each record (``corridas``) and the first of them; a run sees what was published before it."""
    placed = place_among(place_among(history, "fecha_cargue", runs, "run_ts", "__from"), "vigente_hasta", runs, "run_ts", "__to")
    seen = F.coalesce(F.col("__to"), F.lit(runs.count())) - F.col("__from")
    return placed.select(*history.columns, F.coalesce(seen, F.lit(0)).alias("corridas"), F.when(seen > 0, F.col("__from_next").cast("timestamp")).alias("primera_corrida"))


def feed_at(history: DataFrame, moment: str) -> DataFrame:
    """The feed's records as they stood at ``moment``: each identity's latest publication before it."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("fecha_cargue") < at) & (F.col("vigente_hasta").isNull() | (F.col("vigente_hasta") >= at)))


def history_table(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where the publication history is stored."""
    return os.path.join(output_root(spark, output_dir), "tables", "feed_history")


def feed_as_of(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stores the feed's publication history, with how long each record was valid and which logged runs saw it."""
    history = seen_by_runs(validity(feed_side(spark, data_dir)), read_table(spark, data_dir, "ejecuciones"))
    table = history_table(spark, output_dir)
    history.write.mode("overwrite").parquet(table)
    return spark.read.schema(history.schema).parquet(table)


def difference_episodes(report: DataFrame, feed: DataFrame, audits: DataFrame, history_start: str = presets.HISTORY_START) -> DataFrame:
    """Unbroken series of full audits at which a (cut-off date, fund) key has different numbers of rows on both sides.

    ``audits`` has each full audit's date (``fecha_ejecucion``), the last cut-off date it covers (``fin``) and the moment it
    reads the feed (``corte``).  All three grow together, so a row counts from one audit on to the last.  Per key, only the
    audits at which its difference changes are looked at.
    """
    numbered = stored(audits.withColumn("audit", F.row_number().over(Window.orderBy("fecha_ejecucion")) - 1), "audits")
    total, start = numbered.count(), F.lit(history_start).cast("date")
    rows = (report.select("fecha_corte", F.col("codigo_neg").cast("long").alias("codigo_negocio"), F.lit(None).cast("timestamp").alias("t"), F.lit(1).alias("rows"))
            .unionByName(feed.where(F.col("fecha_cargue").isNotNull()).select(*KEY, F.col("fecha_cargue").alias("t"), F.lit(-1).alias("rows"))))
    covered = place_among(rows.where(F.col("fecha_corte") >= start), F.date_sub("fecha_corte", 1).cast("timestamp"), numbered.select(F.col("fin").cast("timestamp").alias("fin")), "fin", "__covered")
    seen = place_among(covered, "t", numbered, "corte", "__seen").withColumn("audit", F.greatest("__covered", "__seen"))
    by_audit = Window.partitionBy(*KEY).orderBy("audit")
    states = (seen.where(F.col("audit") < total).groupBy(*KEY, "audit").agg(F.sum("rows").alias("rows"))
              .withColumn("difference", F.sum("rows").over(by_audit)).withColumn("until", F.coalesce(F.lead("audit").over(by_audit), F.lit(total)) - 1)
              .withColumn("opens", (F.col("difference") != 0) & (F.coalesce(F.lag("difference").over(by_audit), F.lit(0)) == 0))
              .withColumn("episode", F.count_if("opens").over(by_audit)).where("difference <> 0"))
    episodes = states.groupBy(*KEY, "episode").agg(
        F.min("audit").alias("first"), F.max("until").alias("last"), F.min_by("difference", "audit").alias("diferencia_inicial"),
        F.max_by("difference", "audit").alias("diferencia_final"))
    for name, at in {"primera": F.col("first"), "ultima": F.col("last"), "resuelta": F.col("last") + 1}.items():
        dates = numbered.select(F.col("audit").alias(f"__{name}"), F.col("fecha_ejecucion").alias(name))
        episodes = episodes.join(F.broadcast(dates), at == F.col(f"__{name}"), "left")
    return episodes.select(*KEY, "primera", "ultima", "resuelta", (F.col("last") - F.col("first") + 1).cast("long").alias("auditorias"), "diferencia_inicial", "diferencia_final")


def difference_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each count difference was first seen by a weekly audit, how long it stayed open, and when it was resolved."""
    audits = audited_runs(read_table(spark, data_dir, "ejecuciones"), calendar(spark, data_dir)).where("modo = 'full'")
    return difference_episodes(warehouse_side(spark, data_dir), feed_side(spark, data_dir), audits)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

FEED_AS_OF_SQL = f"""
WITH f AS ({TYPED_FEED_SQL}), ids AS (SELECT DISTINCT {", ".join(F_SIDE.identity)}, fecha_cargue FROM f),
spans AS (SELECT *, lead(fecha_cargue) OVER (PARTITION BY {", ".join(F_SIDE.identity)} ORDER BY fecha_cargue) AS vigente_hasta FROM ids),
seen AS (SELECT fecha_cargue, vigente_hasta, COUNT(run_ts) AS corridas, min(run_ts) AS primera_corrida
         FROM (SELECT DISTINCT fecha_cargue, vigente_hasta FROM spans) LEFT JOIN ejecuciones ON run_ts > fecha_cargue AND (vigente_hasta IS NULL OR run_ts <= vigente_hasta) GROUP BY ALL)
SELECT {", ".join(f"f.{c}" for c in TYPED_FEED_COLUMNS)}, s.vigente_hasta, corridas, primera_corrida
FROM f JOIN spans s ON {" AND ".join(f"f.{c} IS NOT DISTINCT FROM s.{c}" for c in [*F_SIDE.identity, "fecha_cargue"])}
JOIN seen ON seen.fecha_cargue IS NOT DISTINCT FROM s.fecha_cargue AND seen.vigente_hasta IS NOT DISTINCT FROM s.vigente_hasta
"""

DIFFERENCE_LIFETIMES_SQL = f"""
WITH runs AS (SELECT s.fecha_ejecucion AS t, s.fin, min(e.run_ts) AS corte
                FROM (SELECT DISTINCT fecha_ejecucion, fin FROM ({RUN_SCHEDULE_WINDOWS_SQL}) WHERE modo = 'full') s
                JOIN ejecuciones e ON CAST(e.run_ts AS DATE) = s.fecha_ejecucion GROUP BY ALL),
audits AS (SELECT *, row_number() OVER (ORDER BY t) AS k FROM runs),
w AS (SELECT fecha_corte, codigo_neg AS codigo_negocio, COUNT(*) AS n FROM ({WIDE_REPORT_SQL}) GROUP BY ALL),
f AS (SELECT fecha_corte, codigo_negocio, fecha_cargue, COUNT(*) AS n FROM ({TYPED_FEED_SQL}) GROUP BY ALL),
keys AS (SELECT fecha_corte, codigo_negocio FROM w UNION SELECT fecha_corte, codigo_negocio FROM f),
open AS (SELECT keys.*, k, t, coalesce(any_value(w.n), 0) - coalesce(SUM(f.n), 0) AS d
         FROM keys JOIN audits ON fecha_corte BETWEEN DATE '{presets.HISTORY_START}' AND fin
         LEFT JOIN w ON w.fecha_corte = keys.fecha_corte AND w.codigo_negocio = keys.codigo_negocio
         LEFT JOIN f ON f.fecha_corte = keys.fecha_corte AND f.codigo_negocio = keys.codigo_negocio AND f.fecha_cargue < corte
         GROUP BY ALL HAVING d <> 0),
e AS (SELECT *, k - row_number() OVER (PARTITION BY fecha_corte, codigo_negocio ORDER BY k) AS episode FROM open)
SELECT fecha_corte, codigo_negocio, min(e.t) AS primera, max(e.t) AS ultima, (SELECT a.t FROM audits a WHERE a.k = max(e.k) + 1) AS resuelta,
       COUNT(*) AS auditorias, CAST(arg_min(d, e.k) AS BIGINT) AS diferencia_inicial, CAST(arg_max(d, e.k) AS BIGINT) AS diferencia_final
FROM e GROUP BY fecha_corte, codigo_negocio, episode
"""
