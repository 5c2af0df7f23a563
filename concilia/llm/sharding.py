"""Sharding: balanced label propagation puts linked documents into the same shard while all shards stay even.

Linked documents start spread over the shards.  In each round every link (a set of documents that belong together)
looks for the shard that already holds most of its documents and still has room, and its other documents ask to move
there.  Shards grant moves only within their quota of rows.  Documents without links then fill the shards up to
their quotas, so sizes in rows never differ by more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concilia.llm.frames import numbered, read_corpus
from concilia.session import stored

ROUNDS = 8


def quotas(rows: int, shards: int) -> list[int]:
    """Rows of each shard: even, the first ones hold one more where needed."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def granted_moves(wanted: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wanted moves (from, to) can happen with every shard staying within its quota.

    Opposite moves are swapped first; then moves go where there is room, which in turn makes room where they left.
    """
    free = list(free)
    granted = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    moved = True
    while moved:
        moved = False
        for (a, b), n in sorted(wanted.items(), key=lambda x: (-x[1], x[0])):
            more = min(n - granted[a, b], free[b])
            if more > 0:
                granted[a, b] += more
                free[a], free[b], moved = free[a] + more, free[b] - more, True
    return granted


def _pick(values: dict, default, *keys: Column) -> Column:
    """Looks up a small driver-side table (at most one entry per pair of shards)."""
    table = F.create_map(*[F.lit(x) for k, v in values.items() for x in (k, v)]) if values else None
    key = keys[0] if len(keys) == 1 else F.concat_ws(">", *keys)
    return F.lit(default) if table is None else F.coalesce(F.try_element_at(table, key), F.lit(default))


def propagate_labels(links: DataFrame, start: DataFrame, limits: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Moves linked documents together.

    ``links`` has one row per (``node``, ``link``); ``start`` gives every linked ``node`` a ``shard`` within ``limits``
    (rows per shard).  Returns ``node`` and ``shard``.  Stops when no move is wanted or possible.
    """
    state = start
    for _ in range(rounds):
        sizes = {r[0]: r[1] for r in state.groupBy("shard").count().collect()}  # one row per shard
        free = [limit - sizes.get(s, 0) for s, limit in enumerate(limits)]
        labelled = links.join(state, "node")
        votes = labelled.groupBy("link", "shard").agg(F.count("*").alias("n"))
        power = F.struct("n", F.xxhash64("link", "shard"), "shard")
        open_to_all = F.col("shard").isin([s for s, room in enumerate(free) if room > 0]) if any(free) else F.lit(True)
        best = votes.groupBy("link").agg(F.max(F.when(open_to_all, power)).alias("best"))
        better = (votes.join(best, "link").where(F.col("best") > power)
                  .select("link", "shard", F.col("best.shard").alias("to"), (F.col("best.n") - F.col("n") + 1).alias("gain")))
        asked = (labelled.join(better, ["link", "shard"]).groupBy("node", "shard", "to")
                 .agg(F.sum("gain").alias("gain"), F.min("link").alias("link"))
                 .groupBy("node", "shard").agg(F.max(F.struct("gain", "to", "link")).alias("move"))
                 .select("node", F.col("shard").alias("leaves"), F.col("move.to").alias("to"), F.col("move.link").alias("link")))
        asked = stored(asked, "moves")
        wanted = {(r[0], r[1]): r[2] for r in asked.groupBy("leaves", "to").count().collect()}  # at most shards squared
        granted = granted_moves(wanted, free)
        if not sum(granted.values()):
            break
        placed = numbered(asked, ["leaves", "to"], ["link", "node"], "place", sum(wanted.values()))
        moves = placed.where(F.col("place") < _pick({f"{a}>{b}": n for (a, b), n in granted.items()}, 0, F.col("leaves"), F.col("to")))
        state = stored(state.join(moves.select("node", "to"), "node", "left")
                       .select("node", F.coalesce("to", "shard").alias("shard")), "shards")
    return state


def assign_shards(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to documents with ``node`` and ``link``.

    ``node`` tells the rows apart; rows with the same ``link`` belong together, and a null link ties to nothing.
    A set of linked rows larger than a shard's quota is spread over several shards, wherever there was room for it.
    Shards differ by at most one row.  An empty table gives an empty result.
    """
    groups = docs.where("link is not null").groupBy("link").count().where("count > 1").select("link")
    links = stored(docs.join(groups, "link").select("node", "link"), "links")
    rows, linked = docs.count(), links.count()
    limits = quotas(rows, shards)
    spread = numbered(links.withColumn("_all", F.lit(0)), ["_all"], ["node"], "place", linked)
    start = stored(spread.select("node", (F.col("place") % shards).cast("int").alias("shard")), "shards")
    settled = propagate_labels(links, start, limits, rounds)
    sizes = {r[0]: r[1] for r in settled.groupBy("shard").count().collect()}
    room, upto = [], 0
    for s, limit in enumerate(limits):
        upto += limit - sizes.get(s, 0)
        room.append(upto)
    rest = numbered(docs.select("node").join(links.select("node"), "node", "left_anti").withColumn("_all", F.lit(0)),
                    ["_all"], ["node"], "place", rows - linked)
    filled = rest.select("node", F.size(F.filter(F.lit(room), lambda end: end <= F.col("place"))).alias("shard"))
    placed = numbered(settled.unionByName(filled), ["shard"], ["node"], "slot", rows)
    return docs.join(placed, "node")


def text_link() -> Column:
    """Equal for equal texts only: two independent checksums and the length; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return F.concat_ws("-", F.xxhash64(text), F.crc32(text), F.octet_length(text))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards with even numbers of rows; documents with equal texts stay together.

    ``size`` is the bytes of the text plus 16 for its record header.  ``grown_shard`` is null: adding a shard to an
    even split moves rows everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        text_link().alias("link"), F.monotonically_increasing_id().alias("node"))
    placed = assign_shards(stored(docs, "sizes"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
