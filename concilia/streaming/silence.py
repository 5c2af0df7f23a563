"""Alerts for funds that stop publishing, raised from the stream of feed records itself.

Every fund keeps the time of its last record.  The alert is due once the feed, not the clock, has moved a given number of
days past it; a timer on the feed's own time raises it even if the fund never publishes again.  When the fund comes back, its
alert is written once more with the time of its return.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from concilia.session import ship_package
from concilia.sources.feed import typed_feed
from concilia.plans.reconcile import TYPED_FEED_SQL
from concilia.streaming.feed_stream import _run, feed_source, read_feed_stream, stream_folder

DAYS = 7
DAY_MICROS = 86_400_000_000
#: The feed's time stays this far behind its newest record, so that records of the same instant are never too late.
MARGIN_MILLIS = 1_000
ALERTS = "codigo_negocio long, last long, next long"


def watch(gap: int):
    """The state function of one fund: rows (fund, last record before a silence, next record) with silences over ``gap`` microseconds."""
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            state.update((last,))
            yield pd.DataFrame({"codigo_negocio": [key[0]], "last": [last], "next": pd.array([None], "Int64")})
            return
        times = np.unique(np.concatenate([np.unique(b["micros"].to_numpy()) for b in batches] + [np.array([] if last is None else [last], np.int64)]))
        silent = np.flatnonzero(np.diff(times) > gap)
        last = int(times[-1])
        state.update((last,))
        due = (last + gap) // 1000 - MARGIN_MILLIS
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        if len(silent):
            yield pd.DataFrame({"codigo_negocio": np.full(len(silent), key[0]), "last": times[silent], "next": pd.array(times[silent + 1], "Int64")})
    return step


def start_silence(spark: SparkSession, source: str, folder: str, days: int, max_files_per_trigger: int | None = None):
    """Starts the stream that raises alerts; returns (alerts path, query)."""
    ship_package(spark)
    records = (typed_feed(read_feed_stream(spark, source, max_files_per_trigger)).where(F.col("fecha_cargue").isNotNull())
               .select("codigo_negocio", "fecha_cargue", F.unix_micros("fecha_cargue").alias("micros")).withWatermark("fecha_cargue", f"{MARGIN_MILLIS} milliseconds"))
    alerts = records.groupBy("codigo_negocio").applyInPandasWithState(watch(days * DAY_MICROS), ALERTS, "last long", "append", GroupStateTimeout.EventTimeTimeout)
    path = os.path.join(folder, "alerts")
    query = (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", os.path.join(folder, "_checkpoints", "alerts"))
             .trigger(availableNow=True).start(path))
    return path, query


def feed_silence(spark: SparkSession, data_dir: str, dias: int = DAYS, output_dir: str | None = None, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Every stretch of more than ``dias`` days in which a fund published nothing, as far as the feed has arrived."""
    source = source or feed_source(data_dir)
    path, query = start_silence(spark, source, stream_folder(spark, f"feed_silence_{dias}", source, output_dir), dias, max_files_per_trigger)
    _run(query)
    alerts = spark.read.schema(ALERTS).parquet(path).groupBy("codigo_negocio", "last").agg(F.max("next").alias("next"))
    return alerts.select("codigo_negocio", F.timestamp_micros("last").alias("ultima"), F.timestamp_micros(F.col("last") + dias * DAY_MICROS).alias("alerta"),
                         F.timestamp_micros("next").alias("reanudacion"))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

FEED_SILENCE_SQL = f"""
WITH f AS (SELECT DISTINCT codigo_negocio, fecha_cargue FROM ({TYPED_FEED_SQL}) WHERE fecha_cargue IS NOT NULL),
n AS (SELECT codigo_negocio, fecha_cargue AS ultima, fecha_cargue + INTERVAL {24 * DAYS} HOUR AS alerta,
             lead(fecha_cargue) OVER (PARTITION BY codigo_negocio ORDER BY fecha_cargue) AS reanudacion FROM f)
SELECT * FROM n WHERE coalesce(reanudacion, (SELECT max(fecha_cargue) FROM f)) > alerta
"""
