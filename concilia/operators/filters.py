"""Projections, filters and casts used to normalise the two sides before they are compared."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.labels import classify_counts, difference_flag, difference_label


def select_report(cells: DataFrame, report_format: int = presets.REPORT_FORMAT,
                  report_type: int = presets.REPORT_TYPE, format_col: str = "nivel1",
                  type_col: str = "tipo_informe") -> DataFrame:
    """Report cells of one format and report type (the daily fund report by default)."""
    return cells.where((F.col(format_col) == report_format) & (F.col(type_col) == report_type))


def filter_window(df: DataFrame, col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose date (or timestamp) lies in ``[start, end]``, the whole last day included.

    Either bound may be open.  A timestamp is compared as ``>= start`` and
    ``< end + 1 day``, so the predicate stays a plain range that Parquet can push down.
    """
    cond = F.lit(True)
    is_ts = dict(df.dtypes)[col].startswith("timestamp")
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        upper = F.date_add(F.lit(end).cast("date"), 1)
        cond = cond & ((F.col(col) < upper) if is_ts else (F.col(col) <= F.lit(end).cast("date")))
    return df.where(cond)


def exclude_codes(df: DataFrame, col: str, codes: Iterable) -> DataFrame:
    """Drops rows whose ``col`` is null or one of ``codes``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*list(codes)))


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Selects ``mapping``'s columns in order: output name -> source column name or expression."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts the named columns; under ANSI mode a value that does not fit its type fails the query.

    Use :mod:`concilia.sources.feed` for raw text that should be validated and
    quarantined instead.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def fill_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Absent counts become 0."""
    return df.fillna(0, subset=list(cols))


def flag_difference(df: DataFrame, left: str, right: str, difference: str = "diferencia", flag: str = "bool",
                    label: str = "validacion") -> DataFrame:
    """Adds ``left - right``, a 0/1 flag of a non-zero difference and its label."""
    d = F.col(left) - F.col(right)
    return df.withColumns({difference: d, flag: difference_flag(d), label: difference_label(d)})


def add_verdict(df: DataFrame, left: str, right: str, out: str = "observacion") -> DataFrame:
    """Adds the six-way count verdict naming the two count columns."""
    return df.withColumn(out, classify_counts(left, right, presets.LEFT_COUNT_NAME, presets.RIGHT_COUNT_NAME))


def filter_verdict(df: DataFrame, verdict: str | None = None, sign: int | None = None,
                   verdict_col: str = "observacion", difference: str = "diferencia") -> DataFrame:
    """Keys with a given verdict, or whose difference has a given sign (1, 0 or -1)."""
    out = df
    if verdict is not None:
        out = out.where(F.col(verdict_col) == verdict)
    if sign is not None:
        out = out.where(F.signum(difference) == sign)
    return out
