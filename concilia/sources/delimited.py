"""Pipe-separated report files: writing, reading back and the run-date folder layout.

Values are written as they are: no trimming, empty text stays empty, quotes
are escaped by doubling.  Each output is a Spark CSV folder (one part file per
task, each with the header line), so large outputs are written in parallel.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concilia import presets
from concilia.functions.dates import format_date

WRITE_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_delimited(df: DataFrame, path: str, skip_empty: bool = False, date_pattern: str | None = None) -> bool:
    """Writes ``df`` pipe-separated with a header at ``path``, replacing what was there.

    With ``skip_empty`` an empty table writes nothing, and an output that an earlier run left at ``path`` is emptied.
    ``date_pattern`` writes dates in another form, such as ``dd/MM/yyyy``.  Returns whether it wrote.
    """
    if date_pattern:
        df = df.select([format_date(f.name, date_pattern).alias(f.name) if f.dataType == T.DateType() else F.col(f.name) for f in df.schema.fields])
    if skip_empty and df.isEmpty():
        clear_output(df.sparkSession, path)
        return False
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return True


def output_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def clear_output(spark: SparkSession, path: str) -> None:
    """Leaves an existing output without files, so rows of an earlier run are not taken for this one's.

    An overwrite without rows into value folders leaves only Spark's success mark.
    """
    if output_exists(spark, path):
        nothing = spark.range(0).select("id", F.col("id").alias("part"))
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a pipe-separated report back with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def run_folder_path(root: str, run_date: str | _dt.date) -> str:
    """Folder of a run date's outputs: ``<root>/F-523/2024/01_Enero/17``."""
    d = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    month = f"{d.month:02d}_{presets.MONTH_NAMES[d.month - 1]}"
    return os.path.join(root, presets.REPORT_FOLDER, str(d.year), month, f"{d.day:02d}")


def write_by_run_date(df: DataFrame, root: str, name: str, run_date: str | _dt.date, skip_empty: bool = False) -> str | None:
    """Writes one output of a run under its run-date folder; returns its path, or None when nothing was written.

    A rerun on the same day replaces the output.
    """
    path = os.path.join(run_folder_path(root, run_date), name)
    return path if write_delimited(df, path, skip_empty) else None
