"""Stacking, aligning and unpivoting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks tables by column name, keeping duplicates; a column missing from a table is null there."""
    if not frames:
        raise ValueError("union_all needs at least one table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def align_counts(left: DataFrame, right: DataFrame, keys: Sequence[str], count: str = "cantidad",
                 suffixes: tuple[str, str] = ("_TeraData", "_Datos_Abiertos")) -> DataFrame:
    """Full outer join of two per-key count tables; keys are coalesced, counts suffixed (null when absent).

    Both inputs are aggregates hash-partitioned on ``keys``, so the join reuses
    their partitioning.  When both sides are still rows,
    :func:`concilia.operators.aggregates.count_both_sides` does the same in one
    aggregation.
    """
    lc, rc = f"{count}{suffixes[0]}", f"{count}{suffixes[1]}"
    l = left.select(*[F.col(k).alias(f"__l_{k}") for k in keys], F.col(count).alias(lc))
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], F.col(count).alias(rc))
    cond = [F.col(f"__l_{k}") == F.col(f"__r_{k}") for k in keys]
    joined = l.join(r, cond, "full_outer")
    return joined.select(*[F.coalesce(f"__l_{k}", f"__r_{k}").alias(k) for k in keys], lc, rc)


def absent_cells(matrix: DataFrame, series: str, date: str = "fecha", present: str = "presente") -> DataFrame:
    """Empty cells of a long presence matrix, as (validacion=True, date, series)."""
    return matrix.where(~F.col(present)).select(F.lit(True).alias("validacion"), F.col(date), F.col(series))
