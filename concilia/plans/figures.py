"""Figures that differ between the warehouse report and the reissued feed, traced to their likely cause.

Equal counts and matching identities say nothing about the figures themselves.  One wrong load or one month published in
thousands makes many wrong figures, so differences are grouped by what probably caused them and corrected together.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia import presets
from concilia.operators.aggregates import pivot_attributes
from concilia.plans.fund_matches import REISSUED_FEED_SQL
from concilia.plans.reconcile import OUT
from concilia.plans.warehouse import PIVOT_GROUP, PIVOT_REPORT_CELLS_SQL, report_facts
from concilia.session import output_root, stored
from concilia.sources.delimited import write_delimited
from concilia.sources.feed import typed_feed
from concilia.sources.tables import read_table

MEASURES = presets.FEED_MEASURES
#: Number of values that a report figure adds up, by column number; the measures follow the five identifiers.
ADDED_UP = {k: f"n_{presets.REPORT_COLUMNS[k]}" for k in range(6, 19)}
THOUSAND = 1000
#: How far apart two figures may be after one is multiplied by a thousand (both are rounded).
ROUNDING = 0.01
SERIES = [c for c in OUT.identity if c != OUT.date]


def single_report_rows(facts: DataFrame) -> DataFrame:
    """Identities that one report row holds: ``w`` (figures), ``n`` (values each adds up) and ``before`` (figures of the day before).

    ``before`` is null unless exactly one row of the same series stands on the day before.
    """
    cells = pivot_attributes(facts, PIVOT_GROUP, "nivel2", "valor", presets.REPORT_COLUMNS, ADDED_UP)
    identity = [F.col("fecha"), F.col("codigo_neg").try_cast("long"), F.col("tipo_entidad"), F.col("codigo_entidad"), F.col("tipo_participa").try_cast("int")]
    rows = cells.select(*[c.alias(name) for c, name in zip(identity, OUT.identity, strict=True)],
                        *[F.col(w).alias(f) for w, f in zip(presets.WAREHOUSE_MEASURES, MEASURES, strict=True)], *ADDED_UP.values())
    single = (rows.groupBy(*OUT.identity).agg(F.count("*").alias("rows"), *[F.min(c).alias(c) for c in (*MEASURES, *ADDED_UP.values())]).where("rows = 1")
              .select(*OUT.identity, F.struct(*MEASURES).alias("w"), F.struct(*[F.col(n).alias(m) for n, m in zip(ADDED_UP.values(), MEASURES, strict=True)]).alias("n")))
    series = Window.partitionBy(*SERIES).orderBy(OUT.date)  # one row a day at most
    follows = F.date_add(F.lag(OUT.date).over(series), 1) == F.col(OUT.date)
    return single.withColumn("before", F.when(follows, F.lag("w").over(series)))


def latest_publications(feed: DataFrame) -> DataFrame:
    """Identities whose latest publication is one record: ``publicada`` and ``f`` (figures)."""
    each = feed.groupBy(*OUT.identity, "fecha_cargue").agg(F.count("*").alias("records"), *[F.min(m).alias(m) for m in MEASURES])
    last = each.groupBy(*OUT.identity).agg(F.max("fecha_cargue").alias("publicada"), *[F.max_by(c, "fecha_cargue").alias(c) for c in ("records", *MEASURES)])
    return last.where("records = 1").select(*OUT.identity, "publicada", F.struct(*MEASURES).alias("f"))


def _join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on the identity, nulls equal; the identity of ``left`` stays."""
    other = right.withColumnsRenamed({c: f"__{c}" for c in OUT.identity})
    return left.join(other, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in OUT.identity], how).drop(*[f"__{c}" for c in OUT.identity])


def _thousandfold(big: Column, small: Column) -> Column:
    return F.coalesce(F.abs(F.try_subtract(big, F.try_multiply(small, F.lit(THOUSAND)))) <= F.lit(ROUNDING).cast("decimal(3,2)"), F.lit(False))


def figure_differences(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per differing figure, with its identity, both values and ``causa``.

    Only identities with one report row and one record at their latest publication are compared; ``feed`` holds exact
    repeats once.  A figure differs when the values are unequal or one of them is null.
    """
    pairs = stored(_join(single_report_rows(facts), latest_publications(feed)).where(
        F.exists(F.array(*[~F.col(f"w.{m}").eqNullSafe(F.col(f"f.{m}")) for m in MEASURES]), lambda differs: differs)), "pairs")
    earlier = (_join(feed.select(*OUT.identity, "fecha_cargue", *MEASURES), pairs.select(*OUT.identity, "publicada", "w")).where("fecha_cargue < publicada")
               .groupBy(*OUT.identity).agg(*[F.max(F.col(m) == F.col(f"w.{m}")).alias(m) for m in MEASURES])
               .select(*OUT.identity, F.struct(*MEASURES).alias("corrected")))
    figures = _join(pairs, earlier, "left").select(*OUT.identity, F.inline(F.array(*[F.struct(
        F.lit(m).alias("medida"), F.col(f"w.{m}").alias("valor_bodega"), F.col(f"f.{m}").alias("valor_feed"), F.col(f"n.{m}").alias("added_up"),
        F.col(f"corrected.{m}").alias("corrected"), F.col(f"before.{m}").alias("before")) for m in MEASURES])))
    w, f = F.col("valor_bodega"), F.col("valor_feed")
    cause = (F.when(F.col("added_up") > 1, "celda repetida").when(w.isNull() | f.isNull(), "sin valor").when(F.col("corrected"), "corregida")
             .when((w != 0) & (f != 0) & (_thousandfold(w, f) | _thousandfold(f, w)), "miles").when(f == F.col("before"), "dia anterior").otherwise("otra"))
    return figures.where(~w.eqNullSafe(f)).select(*OUT.identity, "medida", "valor_bodega", "valor_feed", cause.alias("causa"))


def figure_difference_causes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Differing figures per entity, measure and likely cause, with the first and last date.

    The figures themselves are written pipe-separated.  Only the days that the reissued feed covers are read from the warehouse.
    """
    feed = stored(typed_feed(read_table(spark, data_dir, "feed_reemitido")).distinct(), "reissued")
    first, last = feed.agg(F.min(OUT.date), F.max(OUT.date)).first()
    window = ((first - _dt.timedelta(days=1)).isoformat(), last.isoformat()) if first else (None, None)
    star = [read_table(spark, data_dir, name) for name in ("insumo_entidad", "insumos", "tiempo", "entidades")]
    figures = stored(figure_differences(report_facts(*star, *window), feed), "figures")
    write_delimited(figures, os.path.join(output_root(spark, output_dir), "figures"))
    return figures.groupBy("tipo_entidad", "codigo_entidad", "medida", "causa").agg(
        F.count("*").alias("cifras"), F.min(OUT.date).alias("primera"), F.max(OUT.date).alias("ultima"))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_COUNTS_SQL = ", ".join(f"COUNT(CASE WHEN i.nivel2 = {k} THEN f.valor END) AS {name}" for k, name in ADDED_UP.items())
_SAME_SERIES_SQL = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in SERIES)

FIGURE_DIFFERENCE_CAUSES_SQL = f"""
WITH p AS (SELECT fecha AS fecha_corte, TRY_CAST(trunc(codigo_neg) AS BIGINT) AS codigo_negocio, tipo_entidad, codigo_entidad,
                  TRY_CAST(trunc(tipo_participa) AS INTEGER) AS tipo_participacion, [{", ".join(presets.WAREHOUSE_MEASURES)}] AS v, [{", ".join(ADDED_UP.values())}] AS n
           FROM ({PIVOT_REPORT_CELLS_SQL.replace("i.nivel4,", f"i.nivel4, {_COUNTS_SQL},", 1)})),
p1 AS (SELECT * FROM p QUALIFY COUNT(*) OVER (PARTITION BY {", ".join(OUT.identity)}) = 1),
g AS (SELECT {", ".join(OUT.identity)}, fecha_cargue, [{", ".join(MEASURES)}] AS v FROM (SELECT DISTINCT * FROM ({REISSUED_FEED_SQL}))),
g1 AS (SELECT * FROM g QUALIFY COUNT(*) OVER (PARTITION BY {", ".join(OUT.identity)}, fecha_cargue) = 1
       AND fecha_cargue = MAX(fecha_cargue) OVER (PARTITION BY {", ".join(OUT.identity)})),
d AS (SELECT p1.* EXCLUDE (v, n), g1.fecha_cargue, k, p1.v[k] AS w, g1.v[k] AS f, p1.n[k] AS n, b.v[k] AS before
      FROM p1 JOIN g1 ON p1.fecha_corte = g1.fecha_corte AND {_SAME_SERIES_SQL.format("p1", "g1")}
      LEFT JOIN p1 b ON b.fecha_corte = p1.fecha_corte - 1 AND {_SAME_SERIES_SQL.format("p1", "b")}
      CROSS JOIN range(1, {len(MEASURES) + 1}) r(k) WHERE p1.v[k] IS DISTINCT FROM g1.v[k])
SELECT tipo_entidad, codigo_entidad, {MEASURES}[k] AS medida, CASE WHEN n > 1 THEN 'celda repetida' WHEN w IS NULL OR f IS NULL THEN 'sin valor'
    WHEN EXISTS (SELECT 1 FROM g WHERE g.fecha_corte = d.fecha_corte AND {_SAME_SERIES_SQL.format("g", "d")} AND g.fecha_cargue < d.fecha_cargue AND g.v[k] = w) THEN 'corregida'
    WHEN w <> 0 AND f <> 0 AND (abs(w - {THOUSAND} * f) <= {ROUNDING} OR abs(f - {THOUSAND} * w) <= {ROUNDING}) THEN 'miles'
    WHEN f = before THEN 'dia anterior' ELSE 'otra' END AS causa, COUNT(*) AS cifras, MIN(fecha_corte) AS primera, MAX(fecha_corte) AS ultima
FROM d GROUP BY ALL
"""
