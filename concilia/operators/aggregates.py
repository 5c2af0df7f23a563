"""Aggregations of the audit: attribute pivot, per-key counts and identity tallies.

All of them are hash aggregations with a map-side partial step, so a key that
holds a large share of the rows is reduced before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concilia.presets import SideColumns

SUM_TYPE = "decimal(38,6)"


def pivot_attributes(df: DataFrame, group_by: Sequence[str], attr: str, value: str,
                     names: Mapping[int, str], counts: Mapping[int, str] | None = None) -> DataFrame:
    """Entity-attribute-value rows to one wide row per group.

    Column ``names[k]`` is the sum of the non-null ``value`` of rows with
    ``attr == k`` (null when there are none); repeated rows add up.  Column
    ``counts[k]``, where asked for, is how many values that sum holds.  One
    aggregation with conditional sums needs one shuffle, against two for
    ``pivot()``, which first looks up the distinct attribute values.
    """
    aggs = [F.sum(F.when(F.col(attr) == k, F.col(value))).cast(SUM_TYPE).alias(n) for k, n in names.items()]
    aggs += [F.count(F.when(F.col(attr) == k, F.col(value))).alias(n) for k, n in (counts or {}).items()]
    return df.groupBy(*group_by).agg(*aggs)


def _side(df: DataFrame, cols: SideColumns, out: SideColumns, is_left: bool, with_identity: bool) -> DataFrame:
    sel = [F.col(cols.date).alias(out.date), F.col(cols.fund).cast("long").alias(out.fund)]
    if with_identity:
        sel += [F.col(cols.entity_type).cast("int").alias(out.entity_type),
                F.col(cols.entity_code).cast("int").alias(out.entity_code),
                F.col(cols.share_class).cast("int").alias(out.share_class)]
    return df.select(*sel, F.lit(is_left).alias("__left"))


def count_both_sides(left: DataFrame, right: DataFrame, left_cols: SideColumns, right_cols: SideColumns,
                     out: SideColumns) -> DataFrame:
    """Row counts of both sides per count key, in one aggregation over the union of the keys.

    Columns: the two key columns of ``out``, ``n_left`` and ``n_right`` (0 when the
    key is absent on that side).  One shuffle instead of two counts and a join.
    """
    both = _side(left, left_cols, out, True, False).unionByName(_side(right, right_cols, out, False, False))
    return both.groupBy(out.date, out.fund).agg(F.count_if(F.col("__left")).alias("n_left"),
                                                F.count_if(~F.col("__left")).alias("n_right"))


def identity_tally(left: DataFrame, right: DataFrame, left_cols: SideColumns, right_cols: SideColumns,
                   out: SideColumns) -> DataFrame:
    """Rows of each side per row identity, nulls grouping together (so equal when both null).

    An identity with ``n_right == 0`` marks ``n_left`` left rows that have no
    partner on the right, and the other way round.
    """
    both = _side(left, left_cols, out, True, True).unionByName(_side(right, right_cols, out, False, True))
    return both.groupBy(*out.identity).agg(F.count_if(F.col("__left")).alias("n_left"),
                                           F.count_if(~F.col("__left")).alias("n_right"))


def key_tally(tally: DataFrame, out: SideColumns) -> DataFrame:
    """Per count key: rows on each side and rows without an identity partner on the other side."""
    return tally.groupBy(out.date, out.fund).agg(
        F.sum("n_left").alias("n_left"),
        F.sum("n_right").alias("n_right"),
        F.sum(F.when(F.col("n_right") == 0, F.col("n_left")).otherwise(0)).alias("left_unmatched"),
        F.sum(F.when(F.col("n_left") == 0, F.col("n_right")).otherwise(0)).alias("right_unmatched"),
    )
