"""Typing and validating the open-data feed records.

The feed publishes every field as text.  A record is accepted when its cut-off
date and fund code parse and every other non-null field parses as its type;
otherwise it goes to quarantine, unchanged, with the name of the first field
(in feed order) that failed.  Accepted and quarantined records together are
exactly the raw records; repeated records stay, one row each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.dates import date_parts, date_serial, parse_cutoff_date
from concilia.functions.parse import fails, parse_decimal_text, parse_integer_text, parse_timestamp_text
from concilia.operators.filters import filter_window

TYPED_FEED_COLUMNS = [
    *presets.FEED_FIELDS, "mes", "anho", "fecha_num", "key",
]


def parsed_fields() -> dict[str, Column]:
    """Typed value of every raw feed field (null where the text does not parse)."""
    out: dict[str, Column] = {"fecha_corte": parse_cutoff_date("fecha_corte")}
    for f in presets.FEED_INT_FIELDS:
        out[f] = parse_integer_text(f, "int")
    for f in presets.FEED_LONG_FIELDS:
        out[f] = parse_integer_text(f, "long")
    for f in presets.FEED_TEXT_FIELDS:
        out[f] = F.col(f)
    for f in presets.FEED_MEASURES:
        out[f] = parse_decimal_text(f)
    out["fecha_cargue"] = parse_timestamp_text("fecha_cargue")
    return out


def rejection_reason(parsed: dict[str, Column] | None = None) -> Column:
    """Name of the first raw field that fails validation, or null when the record is valid."""
    parsed = parsed or parsed_fields()
    required = {"fecha_corte", "codigo_negocio"}
    checks = []
    for f in presets.FEED_FIELDS:
        if f in presets.FEED_TEXT_FIELDS:
            continue
        bad = parsed[f].isNull() if f in required else fails(f, parsed[f])
        checks.append(F.when(bad, F.lit(f)))
    return F.coalesce(*checks)


def _expressions(raw: DataFrame) -> dict:
    """The feed's parse, validation and output expressions, built once per Spark application.

    Column expressions are immutable and unresolved, so every plan can share them;
    building them takes hundreds of calls into the JVM.
    """
    key = raw.sparkSession.sparkContext.applicationId
    if key not in _CACHE:
        parsed = parsed_fields()
        reason = rejection_reason(parsed)
        typed = [(F.col(f) if f in presets.FEED_TEXT_FIELDS else F.when(F.col(f).isNotNull(), parsed[f])).alias(f)
                 for f in presets.FEED_FIELDS]
        _CACHE.clear()
        _CACHE[key] = {"parsed": parsed, "reason": reason, "typed": typed}
    return _CACHE[key]


_CACHE: dict[str, dict] = {}


def typed_feed(raw: DataFrame) -> DataFrame:
    """Accepted feed records with typed fields plus mes, anho, fecha_num and key.

    Names are kept exactly as received (case, blanks, Unicode form).
    """
    exprs = _expressions(raw)
    valid = raw.where(exprs["reason"].isNull())
    # Each typed value is guarded by its raw value being present (same result: a
    # null text parses to null).  The guard keeps the projected expressions from
    # matching sub-expressions of the validation filter; otherwise the optimizer's
    # constraint propagation doubles its constraint set once per typed field.
    typed = valid.select(exprs["typed"])
    return date_parts(typed, "fecha_corte").select(
        "*",
        date_serial("fecha_corte").alias("fecha_num"),
        F.concat(date_serial("fecha_corte").cast("string"), F.col("codigo_negocio").cast("string")).alias("key"),
    )


def raw_in_window(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw records that can have a cut-off date in ``[start, end]``, chosen by their text before anything is parsed.

    ISO dates sort like dates, so Parquet skips what lies outside; day-first dates are all kept for the exact filter.
    """
    inside = F.lit(True)
    if start is not None:
        inside &= F.col("fecha_corte") >= start[:10]
    if end is not None:
        inside &= F.col("fecha_corte") < (_dt.date.fromisoformat(end[:10]) + _dt.timedelta(days=1)).isoformat()
    return raw if start is None and end is None else raw.where(inside | F.col("fecha_corte").contains("/"))


def quarantined_feed(raw: DataFrame) -> DataFrame:
    """Rejected raw records, fields as received, with ``motivo`` = the first failing field."""
    reason = _expressions(raw)["reason"]
    return raw.select(*presets.FEED_FIELDS, reason.alias("motivo")).where(F.col("motivo").isNotNull())


def feed_in_window(feed: DataFrame, start: str | None = None, end: str | None = None,
                   date: str = "fecha_corte") -> DataFrame:
    """Typed feed rows with cut-off date in ``[start, end]`` (either bound may be open)."""
    return filter_window(feed, date, start, end)
