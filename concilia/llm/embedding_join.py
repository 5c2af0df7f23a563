"""Near-duplicate vectors: an exact range join on cosine similarity.

Pivot vectors cut space into cells.  A vector belongs to the cell of its nearest pivot and also visits those cells
whose border is so close that, by the triangle inequality, a vector within range may lie behind it.  Cells are then
joined on their own.  Large cells are cut into blocks of bounded size that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.llm.components import connected_components
from concilia.llm.frames import map_batches, read_corpus
from concilia.session import ship_package, stored

LEAST_COSINE = 0.9
#: Vectors of a cell, on average, and of a block, at most about; most pivots (they are sent to every task).
CELL_ROWS = 4_000
MOST_PIVOTS = 1_024


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=1e-300)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def visited_cells(vectors: np.ndarray, pivots: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, cell, whether it is its own cell).  Of two cells, the higher one's vectors visit the lower one.

    The distance to the plane between two pivots is at most the distance to any vector behind it.
    """
    near = vectors @ pivots.T
    own = near.argmax(axis=1)
    reach = np.sqrt(2 - 2 * least_cosine) + 1e-9
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) if len(pivots) <= 64 else np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T)) + 1e-7
    visits = near.max(axis=1)[:, None] - near <= reach * apart[own] + 1e-12
    visits &= np.arange(len(pivots)) <= own[:, None]
    row, cell = np.nonzero(visits)
    return row, cell, cell == own[row]


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i]; afterwards parent holds each group's smallest member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up


def join_blocks(left: np.ndarray, right: np.ndarray | None, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of ``left`` then ``right`` (or of ``left`` against itself): number of links, and the group's first row."""
    n = len(left)
    both = left if right is None else np.concatenate([left, right])
    links, parent = np.zeros(len(both), dtype=np.int64), np.arange(len(both))
    for start in range(0, n, 512):
        part = left[start : start + 512]
        close = part @ (left if right is None else right).T >= least_cosine
        if right is None:
            close &= np.arange(n) > np.arange(start, start + len(part))[:, None]
        a, b = np.nonzero(close)
        a, b = a + start, b + (0 if right is None else n)
        links += np.bincount(a, minlength=len(both)) + np.bincount(b, minlength=len(both))
        _merge(parent, a, b)
    return links, parent


def _links(usable: DataFrame, number: int, least_cosine: float, cell_rows: int) -> DataFrame:
    """Links among ``number`` vectors of one length: per ``node`` and comparison, how many, and the group's first node."""
    count = max(1, min(MOST_PIVOTS, number // cell_rows))
    pivots = unit_vectors(usable.orderBy(F.xxhash64("node"), "node").limit(count).select("embedding").toArrow().column(0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell, own = visited_cells(unit_vectors(batch.column("embedding")), pivots, least_cosine)
            moved = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([moved.column("node"), moved.column("embedding"), pa.array(cell, pa.int32()), pa.array(own)],
                                             ["node", "embedding", "cell", "own"])

    kind = usable.schema["embedding"].dataType.simpleString()
    dealt = stored(map_batches(usable.select("node", "embedding"), deal, f"node long, embedding {kind}, cell int, own boolean"), "cells")
    blocks = dealt.groupBy("cell").agg(F.ceil(F.count_if("own") / cell_rows).cast("int").alias("own_blocks"),
                                       F.ceil(F.count_if(~F.col("own")) / cell_rows).cast("int").alias("visitor_blocks"))
    # Blocks of a cell are numbered own ones first.  Each own block meets itself and every later block.
    block = F.when(F.col("own"), F.pmod(F.xxhash64("node"), "own_blocks")).otherwise(F.col("own_blocks") + F.pmod(F.xxhash64("node"), "visitor_blocks")).cast("int")
    placed = dealt.join(blocks, "cell").withColumn("block", block)
    as_left = F.transform(F.sequence("block", F.col("own_blocks") + F.col("visitor_blocks") - 1), lambda later: F.struct(F.col("block").alias("low"), later.alias("high")))
    as_right = F.transform(F.sequence(F.lit(0), F.least(F.col("block"), F.col("own_blocks")) - 1), lambda first: F.struct(first.alias("low"), F.col("block").alias("high")))
    none = F.filter(as_left, lambda _: F.lit(False))
    meetings = F.concat(F.when(F.col("own"), as_left).otherwise(none), F.when(F.least("block", "own_blocks") > 0, as_right).otherwise(none))
    met = placed.where("own_blocks > 0").select("cell", "node", "embedding", "block", F.explode(meetings).alias("pair")).select(
        "cell", "pair.low", "pair.high", "block", "node", "embedding")

    def join(group: pa.Table) -> pa.Table:
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        left = np.asarray(group.column("block")) == low
        units, nodes = unit_vectors(group.column("embedding")), np.asarray(group.column("node"))
        order = np.concatenate([np.flatnonzero(left), np.flatnonzero(~left)])
        links, first = join_blocks(units[left], None if low == high else units[~left], least_cosine)
        some = links > 0
        return pa.table({"node": nodes[order][some], "links": links[some], "root": nodes[order][first[some]]})

    return stored(met.groupBy("cell", "low", "high").applyInArrow(join, "node long, links long, root long"), "links")


def linked_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Adds ``n_links`` and ``component_id`` (smallest vec_id reachable over links) to ``vec_id`` and ``embedding``.

    Null or zero vectors and vectors with null or non-finite components link with nothing; the others link with vectors
    of their own length.  Repeated rows are vectors of their own.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(vectors.select("vec_id", "embedding", (F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)).alias("usable"),
                                 F.monotonically_increasing_id().alias("node")), "vectors")
    lengths = rows.where("usable").groupBy(F.size("embedding").alias("length")).count().where("count > 1").orderBy("length").collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, [_links(rows.where(F.col("usable") & (F.size("embedding") == r["length"])), r["count"], least_cosine, cell_rows) for r in lengths])
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    marked = (rows.select("vec_id", "node").join(links, "node", "left").join(roots, "node", "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root")))
    smallest = marked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return marked.join(smallest, "root").select("vec_id", "n_links", "component_id")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors; the one with the smallest id of each group is ``kept``."""
    found = linked_vectors(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
