"""Join operators of the audit.

Joins that pair columns of two tables rename the right side's key columns to
private names first, so that two tables derived from the same source never
produce ambiguous column references.  Null-safe pairing (``<=>``) keeps Spark's
equi-join planning: keys are hashed and shuffled, or a small side is broadcast
when Spark's size check (``spark.sql.autoBroadcastJoinThreshold``, re-checked at
run time by adaptive execution) allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pairs = Sequence[tuple[str, str]]


def _private(i: int) -> str:
    return f"__k{i}"


def _conditions(pairs: Pairs, null_safe: bool) -> list[Column]:
    out = []
    for i, (left, _) in enumerate(pairs):
        lc, rc = F.col(left), F.col(_private(i))
        out.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return out


def _keys_only(right: DataFrame, pairs: Pairs) -> DataFrame:
    return right.select([F.col(r).alias(_private(i)) for i, (_, r) in enumerate(pairs)])


def star_join(fact: DataFrame, cells: DataFrame, days: DataFrame, entities: DataFrame,
              cell_key: str = "inm_id", day_key: str = "tie_id", entity_key: str = "ent_id") -> DataFrame:
    """Inner equi-joins of a fact table to its three dimensions; facts without a match drop.

    The dimensions are small; Spark broadcasts them when its size check allows, so
    the fact table is not shuffled and a hot entity causes no skew.
    """
    return fact.join(cells, cell_key, "inner").join(days, day_key, "inner").join(entities, entity_key, "inner")


def join_registry(report: DataFrame, registry: DataFrame, pairs: Pairs) -> DataFrame:
    """Inner join of report rows to registry rows on ``pairs``; nulls never match.

    Every registry row with an equal key pairs with the report row, so a key held
    by two registry rows doubles the report row; unmatched report rows vanish.
    """
    cond = None
    for left, right in pairs:
        c = report[left] == registry[right]
        cond = c if cond is None else cond & c
    return report.join(registry, cond, "inner")


def rows_for_keys(rows: DataFrame, keys: DataFrame, pairs: Pairs, null_safe: bool = False) -> DataFrame:
    """Rows whose key occurs in ``keys`` (a semi join: each row at most once)."""
    return rows.join(_keys_only(keys, pairs), _conditions(pairs, null_safe), "left_semi")


def unmatched_rows(rows: DataFrame, other: DataFrame, pairs: Pairs, null_safe: bool = True) -> DataFrame:
    """Rows with no partner in ``other`` on ``pairs`` (an anti join; duplicates each kept)."""
    return rows.join(_keys_only(other, pairs), _conditions(pairs, null_safe), "left_anti")


def restore_rows(ids: DataFrame, rows: DataFrame, on: Pairs, id_columns: Pairs) -> DataFrame:
    """Join identities back to full rows on ``on`` only, many to many.

    Each (id, row) pair with equal ``on`` values (nulls equal) gives one output row
    whose ``id_columns`` come from the id and whose other columns come from the row.
    ``id_columns`` pairs a column of ``rows`` with the ``ids`` column that replaces it.
    """
    id_names = {r: f"__id{i}" for i, (_, r) in enumerate(id_columns)}
    ids_renamed = ids.select([F.col(c).alias(n) for c, n in id_names.items()])
    conds = [F.col(row_col).eqNullSafe(F.col(id_names[id_col])) for row_col, id_col in on]
    joined = rows.join(ids_renamed, conds, "inner")
    replaced = {row_col: F.col(id_names[id_col]) for row_col, id_col in id_columns}
    return joined.select([replaced.get(c, F.col(c)).alias(c) for c in rows.columns])


def join_within_span(spans: DataFrame, cells: DataFrame, series: str, date: str,
                     first: str = "fecha_minima", last: str = "fecha_maxima") -> DataFrame:
    """Equi-join on the series with the range condition ``first <= date <= last``."""
    c = cells.withColumnRenamed(series, "__series")
    cond = (spans[series] == c["__series"]) & c[date].between(spans[first], spans[last])
    return spans.join(c, cond, "inner").drop("__series")
