"""Quality checks of the feed: repeated records, re-publications, monitoring figures and class labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.labels import share_class_group
from concilia.plans.reconcile import TYPED_FEED_SQL, feed_side
from concilia.plans.warehouse import WIDE_REPORT_SQL, build_wide_report
from concilia.sources.tables import read_table

IDENTITY = ["fecha_corte", "codigo_negocio", "tipo_entidad", "codigo_entidad", "tipo_participacion"]


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Raw records delivered more than once with every field identical (nulls equal), with their copies."""
    return (raw.groupBy(*presets.FEED_FIELDS).agg(F.count(F.lit(1)).alias("copias"))
            .where(F.col("copias") > 1))


def duplicate_identities(feed: DataFrame) -> DataFrame:
    """Identities held by more than one accepted record: rows, distinct publications, first and last."""
    return (feed.groupBy(*IDENTITY)
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("fecha_cargue").alias("publicaciones"),
                 F.min("fecha_cargue").alias("primera"), F.max("fecha_cargue").alias("ultima"))
            .where(F.col("filas") > 1))


def measure_changes(feed: DataFrame) -> DataFrame:
    """Consecutive publications of one identity whose measures differ, with the names of the changed measures.

    Publications of an identity are ordered by publication time (ties by their
    measure values, so the order is fixed); repeats that change nothing are not
    listed.  The window holds one identity's publications only.
    """
    order = [F.col("fecha_cargue").asc_nulls_first(), *[F.col(m).asc_nulls_first() for m in presets.FEED_MEASURES]]
    w = Window.partitionBy(*IDENTITY).orderBy(*order)
    prev = {m: F.lag(m).over(w) for m in presets.FEED_MEASURES}
    changed = F.concat_ws(",", *[F.when(~F.col(m).eqNullSafe(prev[m]), F.lit(m)) for m in presets.FEED_MEASURES])
    with_prev = feed.select(*IDENTITY, "fecha_cargue", F.lag("fecha_cargue").over(w).alias("publicada_antes"),
                            F.row_number().over(w).alias("__n"), changed.alias("medidas_cambiadas"))
    return (with_prev.where((F.col("__n") > 1) & (F.col("medidas_cambiadas") != ""))
            .select(*IDENTITY, "publicada_antes", F.col("fecha_cargue").alias("publicada"), "medidas_cambiadas"))


def approx_distinct_funds(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct funds per cut-off date (HyperLogLog++, relative standard deviation ``rsd``)."""
    return feed.groupBy("fecha_corte").agg(
        F.approx_count_distinct("codigo_negocio", rsd).cast("double").alias("fondos_estimados"))


def publication_lag_percentiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (year, month) of the cut-off date: approximate 50th, 90th and 99th percentile of the publication lag.

    The lag is in calendar days from the cut-off date to the publication date.
    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / ``accuracy``), so a month with many records is never sorted in one task.
    """
    lag = F.datediff(F.to_date("fecha_cargue"), F.col("fecha_corte"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (feed.groupBy(F.year("fecha_corte").alias("anho"), F.month("fecha_corte").alias("mes"))
            .agg(q.alias("__q"))
            .select("anho", "mes", F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90"), F.col("__q")[2].cast("double").alias("p99")))


def class_labels(classes: DataFrame, col: str = "tipo_participacion") -> DataFrame:
    """Each distinct class (null included once) with its investor group."""
    return classes.select(col).distinct().select(col, share_class_group(col).alias("descrip_tip_pat"))


# --- jobs over a folder of tables -------------------------------------------------------------


def feed_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records delivered more than once, all fields identical as received."""
    return exact_duplicates(read_table(spark, data_dir, "feed_f523"))


def feed_duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed identities appearing in more than one accepted record."""
    return duplicate_identities(feed_side(spark, data_dir))


def approx_distinct_funds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimate of distinct funds reported per cut-off date."""
    return approx_distinct_funds(feed_side(spark, data_dir))


def feed_measure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-publications of a feed record that changed its figures, and which ones changed."""
    return measure_changes(feed_side(spark, data_dir))


def publication_lag_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percentiles of the feed's publication delay."""
    return publication_lag_percentiles(feed_side(spark, data_dir))


def participation_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participation class on either side with its investor group."""
    w = build_wide_report(spark, data_dir).select(F.col("tipo_participa").alias("tipo_participacion"))
    f = feed_side(spark, data_dir).select("tipo_participacion")
    return class_labels(w.unionByName(f))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_ALL_FIELDS = ", ".join(presets.FEED_FIELDS)

FEED_EXACT_DUPLICATES_SQL = f"""
SELECT {_ALL_FIELDS}, COUNT(*) AS copias FROM feed_f523 GROUP BY ALL HAVING COUNT(*) > 1
"""

FEED_DUPLICATE_IDENTITIES_SQL = f"""
SELECT fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion, COUNT(*) AS filas,
    COUNT(DISTINCT fecha_cargue) AS publicaciones, min(fecha_cargue) AS primera, max(fecha_cargue) AS ultima
FROM ({TYPED_FEED_SQL})
GROUP BY fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion HAVING COUNT(*) > 1
"""

PARTICIPATION_CLASS_LABELS_SQL = f"""
SELECT tipo_participacion,
    CASE
        WHEN tipo_participacion BETWEEN 100 AND 399 THEN 'Clientes inversionistas'
        WHEN tipo_participacion BETWEEN 400 AND 499 THEN 'Inversionistas institucionales y/o profesionales'
        WHEN tipo_participacion BETWEEN 500 AND 599 THEN 'Clientes inversionistas'
        WHEN tipo_participacion BETWEEN 600 AND 699 THEN 'Cuentas omnibus'
        WHEN tipo_participacion BETWEEN 700 AND 799 THEN 'Otros inversionistas'
        WHEN tipo_participacion BETWEEN 800 AND 899 THEN 'Otros tipos de participaciones'
        ELSE 'NA' END AS descrip_tip_pat
FROM (SELECT tipo_participa AS tipo_participacion FROM ({WIDE_REPORT_SQL})
      UNION SELECT tipo_participacion FROM ({TYPED_FEED_SQL}))
"""

# Exact counterparts of the two estimates, for checking them within their error bounds.
EXACT_DISTINCT_FUNDS_PER_DAY_SQL = f"""
SELECT fecha_corte, CAST(COUNT(DISTINCT codigo_negocio) AS DOUBLE) AS fondos_estimados
FROM ({TYPED_FEED_SQL}) GROUP BY fecha_corte
"""

PUBLICATION_LAGS_SQL = f"""
SELECT CAST(year(fecha_corte) AS INTEGER) AS anho, CAST(month(fecha_corte) AS INTEGER) AS mes,
    CAST(CAST(fecha_cargue AS DATE) - fecha_corte AS INTEGER) AS lag
FROM ({TYPED_FEED_SQL})
"""

_ORDER_SQL = ", ".join(["fecha_cargue NULLS FIRST", *[f"{m} NULLS FIRST" for m in presets.FEED_MEASURES]])
_IDENTITY_SQL = ", ".join(IDENTITY)
_CHANGED_SQL = ", ".join(
    f"CASE WHEN {m} IS DISTINCT FROM lag({m}) OVER w THEN '{m}' END" for m in presets.FEED_MEASURES)

FEED_MEASURE_CHANGES_SQL = f"""
SELECT {_IDENTITY_SQL}, publicada_antes, publicada, medidas_cambiadas FROM (
    SELECT {_IDENTITY_SQL}, lag(fecha_cargue) OVER w AS publicada_antes, fecha_cargue AS publicada,
        row_number() OVER w AS n, concat_ws(',', {_CHANGED_SQL}) AS medidas_cambiadas
    FROM ({TYPED_FEED_SQL})
    WINDOW w AS (PARTITION BY fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion
                 ORDER BY {_ORDER_SQL}))
WHERE n > 1 AND medidas_cambiadas <> ''
"""
