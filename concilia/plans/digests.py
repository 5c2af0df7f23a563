"""Comparing two remote copies of the report by digests, so that rows are exchanged only where the copies differ.

Each side digests its own row identities per fund and day, and folds these into days, months and years.  Two sides then
compare years first and go down only where they differ; the funds of a day are stored by month, and only differing months
are read.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.plans.monthly_store import store_folder
from concilia.plans.reconcile import F_SIDE, OUT, TYPED_FEED_SQL, W_SIDE, feed_side, warehouse_side
from concilia.plans.warehouse import WIDE_REPORT_SQL
from concilia.presets import SideColumns

#: Branches above the funds of a day, each with the length of its dates; from the top down.
LEVELS = {"anho": "YEAR", "mes": "MM", "dia": None}
FUND = "fondo"
DIGEST = ["huella_1", "huella_2"]
BRANCH_SCHEMA = "desde date, filas long, huella_1 long, huella_2 long"


def read_digests(spark: SparkSession, folder: str, level: str) -> DataFrame:
    """One side's stored digests of a level."""
    schema = BRANCH_SCHEMA if level in LEVELS else f"{BRANCH_SCHEMA}, codigo_negocio long, mes date"
    return spark.read.schema(schema).parquet(os.path.join(folder, level))


def _start(unit: str | None, date: str = "desde") -> Column:
    return F.trunc(date, unit) if unit else F.col(date)


def identity_digests(rows: DataFrame, cols: SideColumns) -> DataFrame:
    """Per day and fund: number of rows and a 128-bit digest of its identities and how often each occurs (nulls told apart)."""
    parts = [F.col(cols.date).alias("desde"), F.col(cols.fund).cast("long").alias("codigo_negocio"),
             *[F.col(c).cast("int").alias(f"_{k}") for k, c in enumerate(cols.identity[2:])]]
    ids = rows.select(*parts).groupBy("desde", "codigo_negocio", "_0", "_1", "_2").agg(F.count("*").alias("n"))
    # Hash functions skip nulls, so every nullable part also says whether it is one.
    told = [c for k in range(3) for c in (F.coalesce(f"_{k}", F.lit(0)), F.col(f"_{k}").isNull())]
    return ids.groupBy("desde", "codigo_negocio").agg(
        F.sum("n").alias("filas"), *[F.bit_xor(F.xxhash64(F.lit(k), "desde", "codigo_negocio", *told, "n")).alias(d) for k, d in enumerate(DIGEST)])


def store_digests(rows: DataFrame, cols: SideColumns, folder: str) -> None:
    """Writes one side's digests of every level under ``folder``; the other side is not needed."""
    (identity_digests(rows, cols).withColumn("mes", F.trunc("desde", "MM")).hint("rebalance", "mes")
     .write.mode("overwrite").partitionBy("mes").parquet(os.path.join(folder, FUND)))
    below = FUND
    for level, unit in reversed(LEVELS.items()):
        (read_digests(rows.sparkSession, folder, below).groupBy(_start(unit).alias("desde"))
         .agg(F.sum("filas").alias("filas"), *[F.bit_xor(d).alias(d) for d in DIGEST]).write.mode("overwrite").parquet(os.path.join(folder, level)))
        below = level


def differing_branches(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Branches whose digests differ or that one side lacks, with both sides' numbers of rows."""
    right = right.select(*keys, *[F.col(c).alias(f"__{c}") for c in ("filas", *DIGEST)])
    both = left.join(right, keys, "full_outer")
    same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"__{d}")) for d in DIGEST])
    return both.where(~same | F.col("filas").isNull() | F.col("__filas").isNull()).select(
        *keys, F.coalesce("filas", F.lit(0)).alias("filas_bodega"), F.coalesce("__filas", F.lit(0)).alias("filas_feed"))


def compare_digests(spark: SparkSession, left: str, right: str) -> DataFrame:
    """All differing branches of two sides' stored digests: ``nivel``, ``desde``, ``codigo_negocio`` and both numbers of rows.

    Only branches below differing ones are compared.  At most one date per day of the calendar passes through here.
    """
    found, above, within = [], None, None
    for level, unit in LEVELS.items():
        sides = [read_digests(spark, side, level) for side in (left, right)]
        if above is not None:
            sides = [side.where(_start(above).isin(within)) for side in sides]
        rows = differing_branches(*sides, ["desde"]).collect()
        found += [(level, r["desde"], None, r["filas_bodega"], r["filas_feed"]) for r in rows]
        above, within = unit, [r["desde"] for r in rows]
    branches = spark.createDataFrame(found, "nivel string, desde date, codigo_negocio long, filas_bodega long, filas_feed long")
    months, days = [f[1] for f in found if f[0] == "mes"], spark.createDataFrame([(d,) for d in within], "desde date")
    sides = [read_digests(spark, side, FUND).where(F.col("mes").isin(months)).join(F.broadcast(days), "desde", "left_semi") for side in (left, right)]
    funds = differing_branches(*sides, ["desde", "codigo_negocio"])
    return branches.unionByName(funds.select(F.lit(FUND).alias("nivel"), "desde", "codigo_negocio", "filas_bodega", "filas_feed"))


def digest_compare(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Years, months, days and funds in which warehouse and feed hold different row identities."""
    folder = os.path.join(store_folder(spark, data_dir, output_dir), "digests")
    left, right = os.path.join(folder, "warehouse"), os.path.join(folder, "feed")
    store_digests(warehouse_side(spark, data_dir), W_SIDE, left)
    store_digests(feed_side(spark, data_dir), F_SIDE, right)
    return compare_digests(spark, left, right)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_IDS = ", ".join(OUT.identity)

DIGEST_COMPARE_SQL = f"""
WITH ids AS (SELECT {_IDS}, SUM(w) AS w, SUM(f) AS f FROM (
    SELECT fecha_corte, codigo_neg AS codigo_negocio, tipo_entidad, codigo_entidad, tipo_participa AS tipo_participacion, 1 AS w, 0 AS f FROM ({WIDE_REPORT_SQL})
    UNION ALL SELECT {_IDS}, 0, 1 FROM ({TYPED_FEED_SQL})) GROUP BY ALL),
b AS (SELECT 'anho' AS nivel, CAST(date_trunc('year', fecha_corte) AS DATE) AS desde, NULL AS codigo_negocio, w, f FROM ids
      UNION ALL SELECT 'mes', CAST(date_trunc('month', fecha_corte) AS DATE), NULL, w, f FROM ids
      UNION ALL SELECT 'dia', fecha_corte, NULL, w, f FROM ids UNION ALL SELECT 'fondo', fecha_corte, codigo_negocio, w, f FROM ids)
SELECT nivel, desde, codigo_negocio, CAST(SUM(w) AS BIGINT) AS filas_bodega, CAST(SUM(f) AS BIGINT) AS filas_feed
FROM b GROUP BY ALL HAVING bool_or(w <> f)
"""
