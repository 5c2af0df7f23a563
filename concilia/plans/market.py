"""Figures for readers of the report: monthly market totals and unit values that cannot be right."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.plans.warehouse import PIVOT_REPORT_CELLS_SQL, WIDE_REPORT_COLUMNS, WIDE_REPORT_SQL, build_pivot, build_wide_report
from concilia.session import ship_package

#: Columns that come from the fund registry: repeated registry entries repeat report rows and differ only in these.
REGISTRY_COLUMNS = ["nombre_tipo_patrimonio", "estado", "descrip_estado", "cerrado", "descrip_cerrado", "fecha_hasta_trans", "estado_real"]
POSITION = ["tipo_entidad", "codigo_entidad", "codigo_neg", "tipo_participa"]
#: Figures that hold on a day, and figures that add up over days.
BALANCES = {"saldo": "vlr_fondo", "inversionistas": "num_inver"}
FLOWS = {"aportes": "aporte", "retiros": "retiro", "rendimientos": "rend_abon"}
AMOUNT = "decimal(38,6)"
#: Days on either side whose unit values a value is compared with, how many it takes, and how many deviations are too many.
NEIGHBOUR_DAYS = 15
LEAST_NEIGHBOURS = 10
MOST_DEVIATIONS = 10
#: Values that are sorted in one step (8 bytes each), and the day number of rows without a date.
BLOCK_VALUES = 1 << 20
NO_DAY = -(1 << 30)


def monthly_figures(report: DataFrame) -> DataFrame:
    """Funds, balances and flows per month and investor group, and the change of the balance since the month before.

    A position's balance is that of its own last day of the month, so a missing last day loses nothing.
    """
    once = report.select(*[c for c in WIDE_REPORT_COLUMNS if c not in REGISTRY_COLUMNS]).distinct()
    daily = once.groupBy(F.col("descrip_tip_pat").alias("grupo"), *POSITION, "fecha_corte").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).cast(AMOUNT).alias(name) for name, c in (BALANCES | FLOWS).items()])
    positions = daily.groupBy(F.trunc("fecha_corte", "MM").alias("mes"), "grupo", *POSITION).agg(
        *[F.max_by(name, "fecha_corte").alias(name) for name in BALANCES], *[F.sum(name).cast(AMOUNT).alias(name) for name in FLOWS])
    funds = positions.groupBy("mes", "grupo", "codigo_neg").agg(*[F.sum(name).cast(AMOUNT).alias(name) for name in BALANCES | FLOWS])
    groups = funds.groupBy("mes", "grupo").agg(F.count("codigo_neg").alias("fondos"), *[F.sum(name).cast(AMOUNT).alias(name) for name in BALANCES | FLOWS])
    before = Window.partitionBy("grupo").orderBy("mes")
    follows = F.add_months(F.lag("mes").over(before), 1) == F.col("mes")
    return groups.withColumn("variacion", F.when(follows, F.col("saldo") - F.lag("saldo").over(before)).cast(AMOUNT))


def monthly_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market figures per investor group."""
    return monthly_figures(build_wide_report(spark, data_dir))


def middle(rows: np.ndarray, row: np.ndarray, left: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Medians of sorted rows without one copy of a value ``left`` out (of an even number, the mean of the middle two); ``size`` values remain."""
    low, high = ((np.where(rows[row, k] < left, rows[row, k], rows[row, k + 1])) for k in ((size - 1) // 2, size // 2))
    return (low + high) / 2


def deviations(value: np.ndarray, first: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the median of its neighbours and of their distances from it.

    Day ``i`` has the ``rows[i]`` values from ``first[i]`` on, whose neighbours are the others among the values ``low[i]`` to
    ``high[i]``.  They are sorted once a day, in blocks of days with about as many.
    """
    median, deviation, size = np.full(len(value), np.nan), np.full(len(value), np.nan), high - low
    width = 1 << np.ceil(np.log2(size)).astype(np.int64)
    for w in np.unique(width[size > LEAST_NEIGHBOURS]):
        days = np.flatnonzero((width == w) & (size > LEAST_NEIGHBOURS))
        for block in np.array_split(days, -(-len(days) * int(w) // BLOCK_VALUES)):
            at = low[block][:, None] + np.arange(w)
            around = np.sort(np.where(at < high[block][:, None], value[np.minimum(at, len(value) - 1)], np.inf), axis=1)
            day = np.repeat(np.arange(len(block)), rows[block])
            own = np.arange(len(day)) + np.repeat(first[block] - np.cumsum(rows[block]) + rows[block], rows[block])
            others = size[block][day] - 1
            median[own] = middle(around, day, value[own], others)
            # Leaving out one value or another gives at most three medians a day.
            seen = np.empty(len(day), np.complex128)
            seen.real, seen.imag = day, median[own]
            seen, which = np.unique(seen, return_inverse=True)
            away = np.sort(np.abs(around[seen.real.astype(np.int64)] - seen.imag[:, None]), axis=1)
            deviation[own] = middle(away, which, np.abs(value[own] - median[own]), others)
    return median, deviation


def _outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outliers among rows sorted by series and day.  Only rows whose later neighbours may still come are held, with their earlier ones."""
    held, judged = None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        if not held:
            continue
        new = np.zeros(len(held), dtype=bool)
        for c in (held[name] for name in POSITION):
            absent = np.asarray(c.is_null())
            new[1:] |= np.asarray(pc.fill_null(pc.not_equal(c[1:], c[:-1]), False)) | (absent[1:] != absent[:-1])
        place, value = (np.cumsum(new) << 32) + np.asarray(held["dia"]), np.asarray(held["valor"])
        ready = len(held) if batch is None else max(judged, int(np.searchsorted(place, place[-1] - NEIGHBOUR_DAYS)))
        days, first, rows = np.unique(place[judged:ready], return_index=True, return_counts=True)
        low, high = np.searchsorted(place, days - NEIGHBOUR_DAYS), np.searchsorted(place, days + NEIGHBOUR_DAYS, side="right")
        median, deviation = deviations(value, first + judged, rows, low, high)
        found = np.flatnonzero(np.abs(value - median) > MOST_DEVIATIONS * deviation)
        listed = held.drop_columns(["dia", "valor"]).take(pa.array(found))
        yield from listed.append_column("mediana", pa.array(median[found])).append_column("desviacion", pa.array(deviation[found])).to_batches()
        kept = int(np.searchsorted(place, place[ready] - NEIGHBOUR_DAYS)) if ready < len(held) else len(held)
        held, judged = held.slice(kept), ready - kept


def unit_value_outliers(cells: DataFrame) -> DataFrame:
    """Report rows whose unit value lies far from the same class's values on the days around it.

    The measure is the median distance from the median, which single wrong values hardly move.  A row's neighbours are at
    most a month of values of one class of one fund.
    """
    ship_package(cells.sparkSession)
    values = cells.where(F.col("vlr_unid").isNotNull()).select(
        "fecha", *POSITION, "nivel4", "vlr_unid", F.coalesce(F.unix_date("fecha"), F.lit(NO_DAY)).cast("long").alias("dia"), F.col("vlr_unid").cast("double").alias("valor"))
    listed = values.drop("dia", "valor").withColumns({"mediana": F.lit(0.0), "desviacion": F.lit(0.0)}).schema
    return values.repartition(*POSITION).sortWithinPartitions(*POSITION, "dia").mapInArrow(_outliers, listed)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible unit values of the warehouse report, such as doubled ones."""
    return unit_value_outliers(build_pivot(spark, data_dir))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_POSITION_SQL = ", ".join(POSITION)

MONTHLY_MARKET_REPORT_SQL = f"""
WITH w AS (SELECT DISTINCT * EXCLUDE ({", ".join(REGISTRY_COLUMNS)}), CAST(date_trunc('month', fecha_corte) AS DATE) AS mes, descrip_tip_pat AS grupo FROM ({WIDE_REPORT_SQL})),
last AS (SELECT *, fecha_corte = max(fecha_corte) OVER (PARTITION BY mes, {_POSITION_SQL}) AS at_end FROM w),
g AS (SELECT mes, grupo, COUNT(DISTINCT codigo_neg) AS fondos, {", ".join(f"coalesce(SUM({c}) FILTER (at_end), 0) AS {n}" for n, c in BALANCES.items())},
             {", ".join(f"coalesce(SUM({c}), 0) AS {n}" for n, c in FLOWS.items())} FROM last GROUP BY ALL)
SELECT g.*, g.saldo - p.saldo AS variacion FROM g LEFT JOIN g p ON p.grupo = g.grupo AND p.mes + INTERVAL 1 MONTH = g.mes
"""

MEASURE_OUTLIERS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS i, fecha, {_POSITION_SQL}, nivel4, vlr_unid FROM ({PIVOT_REPORT_CELLS_SQL}) WHERE vlr_unid IS NOT NULL),
n AS (SELECT a.i, CAST(b.vlr_unid AS DOUBLE) AS v, median(CAST(b.vlr_unid AS DOUBLE)) OVER (PARTITION BY a.i) AS mediana, COUNT(*) OVER (PARTITION BY a.i) AS n
      FROM p a JOIN p b ON a.i <> b.i AND abs(a.fecha - b.fecha) <= {NEIGHBOUR_DAYS} AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in POSITION)}),
d AS (SELECT i, any_value(mediana) AS mediana, median(abs(v - mediana)) AS desviacion FROM n WHERE n >= {LEAST_NEIGHBOURS} GROUP BY i)
SELECT p.* EXCLUDE i, mediana, desviacion FROM p JOIN d USING (i) WHERE abs(CAST(vlr_unid AS DOUBLE) - mediana) > {MOST_DEVIATIONS} * desviacion
"""
