"""Continuous processing of the feed as its records are published.

The feed is read with Structured Streaming from the folder (or glob) where
published records land, with the raw feed's declared schema.  Every query runs
with ``availableNow`` triggers: it processes whatever has arrived and stops, and
the next start resumes from its checkpoint, so a record is neither counted
twice nor lost across stops.

* Typed rows and quarantined rows go to Parquet file sinks, which commit each
  micro-batch exactly once through their metadata log.
* Per-key counts are a streaming aggregation in update mode.  Each micro-batch's
  changed keys are written to a changelog table partitioned by batch id with
  dynamic partition overwrite, so a re-run batch replaces its own rows; the
  current table is the latest row of each key.  Late records for old cut-off
  dates simply update old keys: the aggregation keeps no watermark because a key
  can change at any time.
* Every FOLD_EVERY batches the changelog is folded into a snapshot of the current
  table, so a read covers the newest snapshot and the batches after it.
* Reconciliation keeps only feed counts; the warehouse is counted when the verdicts
  are read, so they are right after the warehouse has grown.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concilia import __version__
from concilia.functions.dates import record_key
from concilia.plans.reconcile import label_counts, warehouse_side
from concilia.plans.schedule import calendar, late_rows
from concilia.session import output_root
from concilia.sources.delimited import output_exists
from concilia.sources.feed import quarantined_feed, typed_feed
from concilia.sources.tables import FEED_RAW_SCHEMA

BATCH_COLUMN = "lote"
#: Batches between two snapshots of a changelog.
FOLD_EVERY = 20


def feed_source(data_dir: str) -> str:
    """Stream source of the feed table in ``data_dir`` (its file, or its folder of part files)."""
    return os.path.join(data_dir, "feed_f523.parquet*")


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream with its declared schema (an empty landing folder still has columns)."""
    reader = spark.readStream.schema(FEED_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_folder(spark: SparkSession, name: str, source: str, output_dir: str | None = None) -> str:
    """A stable folder for one stream over one source: its checkpoints and tables live here.

    The package version is part of the name, so a changed query never resumes from
    a checkpoint written by another version of it.
    """
    tag = hashlib.sha1(f"{__version__}|{source}".encode()).hexdigest()[:12]
    return os.path.join(output_root(spark, output_dir), "streams", f"{name}-{tag}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert_by_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(table))
    return write


def newest_snapshot(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Last batch covered by the newest complete snapshot of a changelog, and its folder; (-1, None) without one."""
    root = f"{table}_snapshots"
    if not output_exists(spark, root):
        return -1, None
    location = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(location)
    batches = sorted((int(f.getPath().getName()) for f in found), reverse=True)
    return next(((b, f"{root}/{b}") for b in batches if output_exists(spark, f"{root}/{b}/_SUCCESS")), (-1, None))


def read_changelog(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot and all later batches."""
    upto, snapshot = newest_snapshot(spark, table)
    log = spark.read.schema(schema).parquet(table) if output_exists(spark, table) else spark.createDataFrame([], schema)
    log = log.where(F.col(BATCH_COLUMN) > upto)
    return log if snapshot is None else log.unionByName(spark.read.schema(schema).parquet(snapshot))


def fold_changelog(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], every: int = FOLD_EVERY) -> None:
    """Writes a snapshot of the current table once ``every`` batches have come since the last one.

    A snapshot counts from its success mark on; one that was cut short is written again.
    """
    log = read_changelog(spark, table, schema)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    upto, _ = newest_snapshot(spark, table)
    if last is not None and last - upto >= every:
        values = [f.name for f in schema.fields if f.name not in (*keys, BATCH_COLUMN)]
        latest = latest_per_key(log, keys, values).withColumn(BATCH_COLUMN, F.lit(last).cast("int"))
        latest.write.mode("overwrite").parquet(f"{table}_snapshots/{last}")


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row of each key in a batch-partitioned changelog.

    Each micro-batch writes a key at most once, so every column is taken from
    the same row; one ``max_by`` per column keeps numeric values hash-aggregated.
    """
    return changelog.groupBy(*keys).agg(*[F.max_by(v, F.col(BATCH_COLUMN)).alias(v) for v in values])


# --- ingest ------------------------------------------------------------------------------------


def start_ingest(spark: SparkSession, source: str, folder: str):
    """Starts the typed-rows and quarantine streams; returns (typed path, quarantine path, queries)."""
    raw = read_feed_stream(spark, source)
    typed_path, quarantine_path = os.path.join(folder, "typed"), os.path.join(folder, "quarantine")
    q1 = (typed_feed(raw).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(folder, "_checkpoints", "typed"))
          .trigger(availableNow=True).start(typed_path))
    q2 = (quarantined_feed(raw).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(folder, "_checkpoints", "quarantine"))
          .trigger(availableNow=True).start(quarantine_path))
    return typed_path, quarantine_path, [q1, q2]


def feed_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Validates and types the feed as a stream; returns the typed table once all records have arrived."""
    source = source or feed_source(data_dir)
    folder = stream_folder(spark, "feed_ingest", source, output_dir)
    typed_path, _, queries = start_ingest(spark, source, folder)
    for q in queries:
        _run(q)
    return spark.read.parquet(typed_path)


# --- counts ------------------------------------------------------------------------------------

COUNTS_SCHEMA = T.StructType([
    T.StructField("fecha_corte", T.DateType()), T.StructField("codigo_negocio", T.LongType()),
    T.StructField("cantidad", T.LongType()), T.StructField(BATCH_COLUMN, T.IntegerType())])


COUNT_KEYS = ["fecha_corte", "codigo_negocio"]


def start_counts(spark: SparkSession, source: str, folder: str):
    """Starts the per-key count stream; returns (changelog path, query)."""
    typed = typed_feed(read_feed_stream(spark, source))
    counts = typed.groupBy("fecha_corte", "codigo_negocio").agg(F.count(F.lit(1)).alias("cantidad"))
    table = os.path.join(folder, "counts")
    q = (counts.writeStream.outputMode("update").foreachBatch(_upsert_by_batch(table))
         .option("checkpointLocation", os.path.join(folder, "_checkpoints", "counts"))
         .trigger(availableNow=True).start())
    return table, q


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count of every key in the count changelog."""
    latest = latest_per_key(read_changelog(spark, table, COUNTS_SCHEMA), COUNT_KEYS, ["cantidad"])
    return latest.select(record_key("fecha_corte", "codigo_negocio").alias("key"), "fecha_corte", "codigo_negocio",
                         "cantidad")


def run_counts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Counts what has arrived since the last start and returns every key's current count."""
    table, q = start_counts(spark, source, folder)
    _run(q)
    fold_changelog(spark, table, COUNTS_SCHEMA, COUNT_KEYS)
    return current_counts(spark, table)


def feed_stream_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Keeps per (cut-off date, fund) feed counts up to date; returns them once all records have arrived."""
    source = source or feed_source(data_dir)
    return run_counts(spark, source, stream_folder(spark, "feed_counts", source, output_dir))


# --- reconciliation ----------------------------------------------------------------------------


def warehouse_counts(warehouse: DataFrame) -> DataFrame:
    """Static warehouse rows per (cut-off date, fund)."""
    return (warehouse.groupBy(F.col("fecha_corte"), F.col("codigo_neg").alias("codigo_negocio"))
            .agg(F.count(F.lit(1)).alias("n_left")))


def current_verdicts(feed_counts: DataFrame, w_counts: DataFrame) -> DataFrame:
    """Every key's verdict from the feed's current counts and the warehouse's."""
    both = w_counts.join(feed_counts.select(*COUNT_KEYS, F.col("cantidad").alias("n_right")), COUNT_KEYS, "full")
    return label_counts(both.fillna(0, ["n_left", "n_right"]))


def feed_stream_reconcile(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Reconciles the published feed against the warehouse continuously; returns every key's final verdict."""
    source = source or feed_source(data_dir)
    feed_counts = run_counts(spark, source, stream_folder(spark, "feed_reconcile", source, output_dir))
    return current_verdicts(feed_counts, warehouse_counts(warehouse_side(spark, data_dir)))


# --- late rows ---------------------------------------------------------------------------------


def start_late_rows(spark: SparkSession, source: str, folder: str, cal: DataFrame):
    """Starts the stream that flags late records against the (static, broadcast) business calendar."""
    flagged = late_rows(typed_feed(read_feed_stream(spark, source)), cal)
    path = os.path.join(folder, "late_rows")
    q = (flagged.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(folder, "_checkpoints", "late_rows"))
         .trigger(availableNow=True).start(path))
    return path, q


def feed_stream_late_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Flags late feed records as they arrive; returns all flagged rows once all records have arrived."""
    source = source or feed_source(data_dir)
    path, q = start_late_rows(spark, source, stream_folder(spark, "feed_late_rows", source, output_dir),
                              calendar(spark, data_dir))
    _run(q)
    return spark.read.parquet(path)
