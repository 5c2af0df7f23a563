"""Text-to-type parsing that returns null instead of failing, for validating raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,6)"
INTEGER_TEXT = r"^ *[+-]?[0-9]+(\.0*)? *$"
# An ISO date, alone or with a time of day.
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer_text(c: Column | str, target: str = "int") -> Column:
    """Integer of a text, accepting a zero fraction ('5.0' is 5); null when not an integer.

    The form of the text decides: a cast to decimal would round '5.0000004' to 5.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_replace(F.trim(c), r"\.0*$", "").try_cast(target))


def parse_decimal_text(c: Column | str, target: str = DECIMAL_TYPE) -> Column:
    """Decimal of a text; null when it is not a number (such as 'N/D')."""
    return _col(c).try_cast(target)


def parse_timestamp_text(c: Column | str) -> Column:
    """Timestamp of an ISO date-time text such as ``2024-01-04T06:12:33.000``; null when invalid."""
    c = _col(c)
    return F.when(c.rlike(ISO_TEXT), c.try_cast("timestamp"))


def fails(raw: Column | str, parsed: Column) -> Column:
    """True when a raw value is present but its parsed value is null."""
    return _col(raw).isNotNull() & parsed.isNull()
