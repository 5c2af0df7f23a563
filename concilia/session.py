"""Where jobs keep their outputs and intermediate tables.

Jobs never pick a machine-local folder: outputs go under an explicit
``output_dir``, or under the shared folder the cluster names in
``spark.concilia.outputDir``, or else in a ``concilia`` folder inside the shared
``spark.checkpoint.dir``.  Lineage is cut with reliable ``checkpoint()`` into
that same shared checkpoint folder, so a lost executor only costs a re-read.
"""

from __future__ import annotations

import contextlib
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.concilia.outputDir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``stored`` made since the innermost ``stored_alone`` began.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster session must name one (``spark.checkpoint.dir``); a ``local[...]``
    session without one gets a fresh folder of its own, since its only machine
    is the local one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="concilia-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors for this job")


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root folder for written tables and report files."""
    if output_dir:
        return output_dir
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "concilia")


def run_scoped_dir(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A folder that no earlier run used, for intermediate tables of one run."""
    return os.path.join(output_root(spark, output_dir), "_runs", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Later actions on the result read the checkpoint instead of recomputing the
    plan, and a lost executor does not send the job back to the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query run inside as soon as it ends, instead of when the driver collects garbage.

    For queries whose plan is run once: a second run would have to make them again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder on shared storage and returns it read back.

    Later steps read single columns from it, and a lost executor costs no more than a re-read.
    """
    folder = run_scoped_dir(df.sparkSession, name)
    made = _STEPS.get()
    if made is not None:
        made.append(folder)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_alone(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stores what ``build`` returns, then removes the tables that ``build`` stored on its way.

    For results of several steps whose intermediate tables would otherwise fill the shared folder.
    """
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        result = build()
    finally:
        _STEPS.reset(outer)
    result = stored(result, name)
    for folder in steps:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def window_folder(spark: SparkSession, start: str | None, end: str | None, output_dir: str | None = None) -> str:
    """Folder of the report files of an audit over an explicit date window (not tied to a run date)."""
    label = f"{start or 'inicio'}_{end or 'fin'}"
    return os.path.join(output_root(spark, output_dir), "F-523", "ventanas", label)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the session's Python workers (once per application).

    Clusters usually have the package installed on every node; shipping it as a zip with ``addPyFile``
    also covers sessions whose workers start elsewhere.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="concilia-package-")
    archive = shutil.make_archive(os.path.join(staging, "concilia"), "zip", os.path.dirname(package_dir), "concilia")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
