"""The audit's result from the whole down to entity type, entity and fund, over all years, each year and each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.plans.reconcile import F_SIDE, TYPED_FEED_SQL, W_SIDE, feed_side, warehouse_side
from concilia.plans.warehouse import WIDE_REPORT_SQL
from concilia.presets import SideColumns
from concilia.session import stored

PLACE = ["tipo_entidad", "codigo_entidad", "codigo_negocio"]
#: Name of each level by how many columns of PLACE it keeps.
LEVELS = ["total", "tipo", "entidad", "fondo"]
PERIODS = ["anho", "mes"]
GROUP = ["nivel", "periodo", *PLACE, "desde"]
FIGURES = ["filas_bodega", "filas_feed", "celdas_con_diferencia", "dias_con_diferencia", "fondos_con_diferencia"]


def _cells(rows: DataFrame, cols: SideColumns, side: str) -> DataFrame:
    return rows.select(F.col(cols.date).alias("fecha_corte"), F.col(cols.entity_type).cast("int").alias(PLACE[0]), F.col(cols.entity_code).cast("int").alias(PLACE[1]),
                       F.col(cols.fund).cast("long").alias(PLACE[2]), F.lit(side).alias("side"))


def rolled_up(rows: DataFrame, also: list[str], **figures: Column) -> DataFrame:
    """``figures`` of every level and period, in one pass of grouping sets; ``also`` names columns that every group keeps.

    ``rows`` has the columns of PLACE and ``mes``, the first day of the month.
    """
    rows = rows.withColumn("anho", F.trunc("mes", "YEAR"))
    sets = [[*PLACE[:kept], *period, *also] for kept in range(len(LEVELS)) for period in ([], *([p] for p in PERIODS))]
    level = F.lit(LEVELS[-1])
    for kept in range(len(PLACE) - 1, -1, -1):
        level = F.when(F.grouping(PLACE[kept]) == 1, LEVELS[kept]).otherwise(level)
    period = F.when(F.grouping("anho") == 0, "anho").when(F.grouping("mes") == 0, "mes").otherwise("total")
    return (rows.groupingSets(sets, *PLACE, *PERIODS, *also)
            .agg(level.alias("nivel"), period.alias("periodo"), *[c.alias(name) for name, c in figures.items()])
            .withColumn("desde", F.coalesce(*PERIODS)).drop(*PERIODS))


def rollup_counts(left: DataFrame, right: DataFrame, left_cols: SideColumns = W_SIDE, right_cols: SideColumns = F_SIDE) -> DataFrame:
    """Rows of both sides and differing cells, days and funds for every level and period.

    A cell is one fund of one entity on one day.  Rows and cells are added up per fund and month before they are rolled up;
    only differing cells take part in the distinct counts.
    """
    cells = stored(_cells(left, left_cols, "left").unionByName(_cells(right, right_cols, "right")).groupBy("fecha_corte", *PLACE)
                   .agg(F.count_if(F.col("side") == "left").alias("w"), F.count_if(F.col("side") == "right").alias("f"))
                   .withColumn("mes", F.trunc("fecha_corte", "MM")), "cells")
    monthly = cells.groupBy(*PLACE, "mes").agg(F.sum("w").alias("w"), F.sum("f").alias("f"), F.count_if(F.col("w") != F.col("f")).alias("cells"))
    differing = cells.where("w <> f").withColumn("fund", F.col("codigo_negocio"))
    sums = rolled_up(monthly, [], filas_bodega=F.sum("w"), filas_feed=F.sum("f"), celdas_con_diferencia=F.sum("cells"))
    days = rolled_up(differing, ["fecha_corte"]).groupBy(*GROUP).agg(F.count("*").alias("dias_con_diferencia"))
    funds = rolled_up(differing, ["fund"]).groupBy(*GROUP).agg(F.count("fund").alias("fondos_con_diferencia"))
    together = sums.unionByName(days, allowMissingColumns=True).unionByName(funds, allowMissingColumns=True)
    return together.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])


def audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit rolled up by entity type, entity and fund, and by year and month."""
    return rollup_counts(warehouse_side(spark, data_dir), feed_side(spark, data_dir))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_LEVEL_SQL = [f"""SELECT '{level}' AS nivel, '{period}' AS periodo, {", ".join(c if k < kept else f"NULL AS {c}" for k, c in enumerate(PLACE))}, {since} AS desde,
    SUM(w) AS filas_bodega, SUM(f) AS filas_feed, COUNT(*) FILTER (w <> f) AS celdas_con_diferencia, COUNT(DISTINCT fecha_corte) FILTER (w <> f) AS dias_con_diferencia,
    COUNT(DISTINCT codigo_negocio) FILTER (w <> f) AS fondos_con_diferencia FROM cells GROUP BY {", ".join(["1", "2", *PLACE[:kept], "6"])}"""
              for kept, level in enumerate(LEVELS)
              for period, since in {"total": "CAST(NULL AS DATE)", "anho": "CAST(date_trunc('year', fecha_corte) AS DATE)", "mes": "CAST(date_trunc('month', fecha_corte) AS DATE)"}.items()]

AUDIT_ROLLUP_SQL = f"""
WITH cells AS (SELECT fecha_corte, {", ".join(PLACE)}, SUM(w) AS w, SUM(f) AS f FROM (
    SELECT fecha_corte, tipo_entidad, codigo_entidad, codigo_neg AS codigo_negocio, 1 AS w, 0 AS f FROM ({WIDE_REPORT_SQL})
    UNION ALL SELECT fecha_corte, {", ".join(PLACE)}, 0, 1 FROM ({TYPED_FEED_SQL})) GROUP BY ALL)
SELECT * REPLACE (CAST(filas_bodega AS BIGINT) AS filas_bodega, CAST(filas_feed AS BIGINT) AS filas_feed) FROM ({" UNION ALL ".join(_LEVEL_SQL)})
"""
