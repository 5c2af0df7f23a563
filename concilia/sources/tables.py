"""Reading the report's tables from a folder of Parquet files, with declared schemas.

Declared schemas mean an empty or missing-column extract still has the columns
the jobs expect, and no file is sampled to infer types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from concilia import presets

DEC = T.DecimalType(28, 6)

SCHEMAS: dict[str, T.StructType] = {
    "insumo_entidad": T.StructType([
        T.StructField("inm_id", T.LongType()), T.StructField("tie_id", T.LongType()),
        T.StructField("ent_id", T.LongType()), T.StructField("valor", DEC)]),
    "insumos": T.StructType([
        T.StructField("inm_id", T.LongType()), T.StructField("nivel1", T.IntegerType()),
        T.StructField("nivel2", T.IntegerType()), T.StructField("nivel4", T.IntegerType()),
        T.StructField("tipo_informe", T.IntegerType())]),
    "tiempo": T.StructType([
        T.StructField("tie_id", T.LongType()), T.StructField("fecha", T.DateType()),
        T.StructField("anno", T.IntegerType()), T.StructField("nombre_mes", T.StringType())]),
    "entidades": T.StructType([
        T.StructField("ent_id", T.LongType()), T.StructField("tipo_entidad", T.IntegerType()),
        T.StructField("nombre_tipo_entidad", T.StringType()), T.StructField("codigo_entidad", T.IntegerType()),
        T.StructField("nombre_entidad", T.StringType())]),
    "patrimonios_autonomos": T.StructType([
        T.StructField("tipo_entidad", T.IntegerType()), T.StructField("codigo_entidad", T.IntegerType()),
        T.StructField("subtipo_patrimonio", T.IntegerType()), T.StructField("codigo_patrimonio", T.LongType()),
        T.StructField("nombre_tipo_patrimonio", T.StringType()), T.StructField("estado", T.IntegerType()),
        T.StructField("cerrado", T.IntegerType()), T.StructField("fecha_hasta_trans", T.DateType())]),
    "feed_f523": T.StructType([T.StructField(f, T.StringType()) for f in presets.FEED_FIELDS]),
    "feed_reemitido": T.StructType([T.StructField(f, T.StringType()) for f in presets.FEED_FIELDS]),
    "festivos": T.StructType([T.StructField("fecha", T.DateType()), T.StructField("nombre", T.StringType())]),
    "ejecuciones": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("reporte", T.StringType())]),
    "resumenes": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("llaves_con_diferencia", T.LongType()),
        T.StructField("faltan_en_bodega", T.LongType()), T.StructField("faltan_en_feed", T.LongType())]),
}

FEED_RAW_SCHEMA = SCHEMAS["feed_f523"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
