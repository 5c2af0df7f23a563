"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from concilia.session import ship_package
from concilia.sources.tables import table_path

#: Rows that one task numbers together in ``numbered``.
ROWS_PER_RANGE = 50_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of ``data_dir`` with its own columns."""
    return spark.read.parquet(table_path(data_dir, name))


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, rows: int) -> DataFrame:
    """Numbers the rows of each key from 0 without gaps, however many rows one key holds.

    Rows of a key are dealt to ranges by a hash of ``order`` and numbered inside each range; a table with
    one count per key and range supplies the offsets.  ``rows`` is the number of rows of ``df``.
    Rows equal in all of ``order`` are interchangeable.  No key may be null.
    """
    ranges = max(1, -(-rows // ROWS_PER_RANGE))
    dealt = df.withColumn("_range", F.pmod(F.xxhash64(F.lit(name), *order), F.lit(ranges)))
    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    if ranges == 1:
        return dealt.withColumn(name, F.row_number().over(within).cast("long") - 1).drop("_range")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys, "_range").count().withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    return (dealt.withColumn(name, F.row_number().over(within).cast("long") - 1)
            .join(offsets.drop("count"), [*keys, "_range"])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_range", "_offset"))


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, a hash of the whole row: equal for equal rows, whatever ids repeat or are null."""
    plain = [f"`{f.name}`" for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    return docs.withColumn("_key", F.xxhash64(*plain))


def rejoined(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The document of every row of ``decisions`` (by ``_key``), with the decisions' other columns.

    A document repeated in ``docs`` counts once here; ``decisions`` says how often it comes back.
    """
    return keyed(docs).dropDuplicates(["_key"]).join(decisions, "_key").drop("_key")
