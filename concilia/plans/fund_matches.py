"""Funds that are missing only because the other copy lists them under another code, found by their nearly equal names.

Two names at most two edits apart share one of three pieces of the first name, at nearly the same place in the second.  Names
are joined on such pieces within one entity, so only likely pairs are compared letter by letter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.plans.reconcile import TYPED_FEED_SQL
from concilia.session import ship_package, stored
from concilia.sources.feed import typed_feed
from concilia.sources.tables import read_table

ENTITY = ["tipo_entidad", "codigo_entidad"]
FUND = [*ENTITY, "codigo_negocio"]
MOST_EDITS = 2


def plain_name(name: str) -> str:
    """A name without accents, in lower case, with single blanks."""
    return " ".join("".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower().split())


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def fund_names(feed: DataFrame) -> DataFrame:
    """Distinct plain names of every fund; null and empty names are left out."""
    ship_package(feed.sparkSession)
    raw = feed.select(*FUND, "nombre_patrimonio").dropna().distinct()
    return raw.select(*FUND, F.pandas_udf(_plain_names, "string")("nombre_patrimonio").alias("name")).where("name <> ''").distinct()


def _cut(length: Column, k: Column) -> Column:
    """Where the k-th of the pieces of a name of this length starts."""
    return F.floor(length * k / (MOST_EDITS + 1)).cast("int")


def close_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of funds (``left`` and ``right`` structs) of one entity with the fewest edits between any two of their names."""
    numbers = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))
    shifts = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))
    start, size = _cut(F.col("length"), F.col("k")), _cut(F.col("length"), F.col("k") + 1) - _cut(F.col("length"), F.col("k"))
    pieces = (left.select(*ENTITY, F.struct(*FUND).alias("left"), F.col("name").alias("left_name"), F.length("name").alias("length"), numbers.alias("k"))
              .withColumn("piece", F.substring("left_name", start + 1, size)))
    probes = (right.select(*ENTITY, F.struct(*FUND).alias("right"), F.col("name").alias("right_name"), shifts.alias("longer"))
              .withColumn("length", F.length("right_name") + F.col("longer")).where("length > 0").drop("longer")
              .select("*", numbers.alias("k")).select("*", shifts.alias("shift")).where(start + F.col("shift") >= 0)
              .withColumn("piece", F.substring("right_name", start + F.col("shift") + 1, size)).drop("shift").distinct())
    edits = F.levenshtein("left_name", "right_name", MOST_EDITS)
    return (pieces.join(probes, [*ENTITY, "length", "k", "piece"]).withColumn("edits", edits).where("edits >= 0")
            .groupBy("left", "right").agg(F.min("edits").alias("distancia")))


def recoded_funds(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of a fund that only ``old`` has and one that only ``new`` has, with nearly equal names and a common date."""
    names = [stored(fund_names(feed), "names") for feed in (old, new)]
    dates = [feed.select(*FUND, "fecha_corte").dropna().distinct() for feed in (old, new)]
    funds = [feed.select(*FUND).distinct() for feed in (old, new)]
    pairs = stored(close_names(names[0].join(funds[1], FUND, "left_anti"), names[1].join(funds[0], FUND, "left_anti")), "pairs")
    side = [d.select(F.struct(*FUND).alias(name), "fecha_corte") for d, name in zip(dates, ("left", "right"), strict=True)]
    common = pairs.join(side[0], "left").join(side[1], ["right", "fecha_corte"])
    return (common.groupBy("left", "right", "distancia").agg(F.count("*").alias("dias_comunes"))
            .select(*[F.col(f"left.{c}").alias(c) for c in ENTITY], F.col("left.codigo_negocio").alias("codigo_anterior"),
                    F.col("right.codigo_negocio").alias("codigo_nuevo"), "distancia", "dias_comunes"))


def fund_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds of the feed that the reissued feed lists under another code."""
    return recoded_funds(*(typed_feed(read_table(spark, data_dir, name)) for name in ("feed_f523", "feed_reemitido")))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

REISSUED_FEED_SQL = TYPED_FEED_SQL.replace("FROM feed_f523", "FROM feed_reemitido")

_NAMES_SQL = """SELECT DISTINCT tipo_entidad, codigo_entidad, codigo_negocio, fecha_corte,
    regexp_replace(trim(regexp_replace(lower(strip_accents(nombre_patrimonio)), '\\s+', ' ', 'g')), '^ | $', '', 'g') AS name"""

FUND_CODE_MATCHES_SQL = f"""
WITH f AS ({_NAMES_SQL} FROM ({TYPED_FEED_SQL})), g AS ({_NAMES_SQL} FROM ({REISSUED_FEED_SQL})),
fo AS (SELECT * FROM f WHERE (tipo_entidad, codigo_entidad, codigo_negocio) NOT IN (SELECT (tipo_entidad, codigo_entidad, codigo_negocio) FROM g WHERE tipo_entidad + codigo_entidad IS NOT NULL)),
go AS (SELECT * FROM g WHERE (tipo_entidad, codigo_entidad, codigo_negocio) NOT IN (SELECT (tipo_entidad, codigo_entidad, codigo_negocio) FROM f WHERE tipo_entidad + codigo_entidad IS NOT NULL)),
near AS (SELECT a.tipo_entidad, a.codigo_entidad, a.codigo_negocio AS codigo_anterior, b.codigo_negocio AS codigo_nuevo, MIN(levenshtein(a.name, b.name)) AS distancia
         FROM (SELECT DISTINCT * EXCLUDE fecha_corte FROM fo WHERE name <> '') a JOIN (SELECT DISTINCT * EXCLUDE fecha_corte FROM go WHERE name <> '') b
         ON a.tipo_entidad = b.tipo_entidad AND a.codigo_entidad = b.codigo_entidad AND levenshtein(a.name, b.name) <= {MOST_EDITS} GROUP BY ALL)
SELECT near.*, COUNT(DISTINCT fo.fecha_corte) AS dias_comunes FROM near
JOIN fo ON fo.tipo_entidad = near.tipo_entidad AND fo.codigo_entidad = near.codigo_entidad AND fo.codigo_negocio = codigo_anterior
JOIN go ON go.tipo_entidad = near.tipo_entidad AND go.codigo_entidad = near.codigo_entidad AND go.codigo_negocio = codigo_nuevo AND go.fecha_corte = fo.fecha_corte
GROUP BY ALL
"""
