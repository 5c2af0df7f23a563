"""Turning warehouse rows that the feed lacks into feed records ready to publish."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia import presets
from concilia.plans.reconcile import MISSING_FROM_FEED_ALL_KEYS_SQL, TYPED_FEED_SQL, feed_side, missing_from_feed_all_keys
from concilia.session import output_root
from concilia.sources.feed import quarantined_feed
from concilia.sources.tables import FEED_RAW_SCHEMA

#: Feed fields that the warehouse report holds under another name.
REPORT_FIELDS = {"tipo_negocio": "tipo_patrimonio", "subtipo_negocio": "subtipo_patrimonio", "codigo_negocio": "codigo_neg", "principal_compartimento": "princ_compar",
                 "tipo_participacion": "tipo_participa", **dict(zip(presets.FEED_MEASURES, presets.WAREHOUSE_MEASURES, strict=True))}
#: Names that only the feed knows.
FEED_NAMES = ["nombre_patrimonio", "nombre_subtipo_patrimonio"]
FUND = ["tipo_entidad", "codigo_entidad", "codigo_negocio"]
TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def latest_names(feed: DataFrame) -> DataFrame:
    """Each fund's names as last published; of several at the same time, the smallest text."""
    newest_first = -F.coalesce(F.unix_micros("fecha_cargue"), F.lit(-(1 << 62)))
    return feed.groupBy(*FUND).agg(*[F.min(F.when(F.col(n).isNotNull(), F.struct(newest_first, F.col(n).alias("name"))))["name"].alias(n) for n in FEED_NAMES])


def feed_records(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Warehouse report rows as raw feed records, all text, with one publication time for the whole run."""
    known = names.select(*[F.col(c).alias(f"__{c}") for c in FUND], *FEED_NAMES)
    joined = rows.join(known, [F.col(REPORT_FIELDS.get(c, c)) == F.col(f"__{c}") for c in FUND], "left")
    special = {"fecha_corte": F.date_format("fecha_corte", TIME_TEXT), "fecha_cargue": F.date_format(F.current_timestamp(), TIME_TEXT)}
    return joined.select(*[special.get(f, F.col(REPORT_FIELDS.get(f, f)).cast("string")).alias(f) for f in presets.FEED_FIELDS])


def feed_publication(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Feed records for every warehouse row that the feed lacks, written as JSON objects and checked as the feed is."""
    records = feed_records(missing_from_feed_all_keys(spark, data_dir), latest_names(feed_side(spark, data_dir)))
    path = os.path.join(output_root(spark, output_dir), "publications", "feed_f523")
    records.write.mode("overwrite").json(path)
    written = spark.read.schema(FEED_RAW_SCHEMA).json(path)
    rejected = quarantined_feed(written).first()
    if rejected is not None:
        raise ValueError(f"a record to publish fails the feed's validation at {rejected['motivo']}: {rejected.asDict()}")
    return written


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_TEXT_SQL = {"fecha_corte": "strftime(m.fecha_corte, '%Y-%m-%dT00:00:00.000')", **{n: f"{n}.name" for n in FEED_NAMES}}

FEED_PUBLICATION_SQL = f"""
WITH m AS ({MISSING_FROM_FEED_ALL_KEYS_SQL}), f AS ({TYPED_FEED_SQL}),
{", ".join(f'''{n} AS (SELECT {", ".join(FUND)}, {n} AS name FROM f WHERE {n} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {", ".join(FUND)} ORDER BY fecha_cargue DESC NULLS LAST, {n}) = 1)''' for n in FEED_NAMES)}
SELECT {", ".join(f"{_TEXT_SQL.get(c, f'CAST(m.{REPORT_FIELDS.get(c, c)} AS VARCHAR)')} AS {c}" for c in presets.FEED_FIELDS if c != "fecha_cargue")}
FROM m {" ".join(f"LEFT JOIN {n} ON " + " AND ".join(f"{n}.{c} = m.{REPORT_FIELDS.get(c, c)}" for c in FUND) for n in FEED_NAMES)}
"""
