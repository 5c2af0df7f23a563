"""Label and verdict columns: status codes, investor groups and count verdicts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from concilia import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c: Column | str, mapping: Mapping[int, str]) -> Column:
    """Code -> label; a code not in ``mapping`` (or null) gives null."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out


def effective_status(date: Column | str, valid_until: Column | str) -> Column:
    """'Activo' while ``date <= valid_until`` or ``valid_until`` is null, else 'Cerrado'."""
    date, valid_until = _col(date), _col(valid_until)
    return (F.when((date <= valid_until) | valid_until.isNull(), F.lit(presets.ACTIVE_LABEL))
            .otherwise(F.lit(presets.CLOSED_LABEL)))


def bucket_ranges(c: Column | str, ranges: Sequence[tuple[int, int, str]] = tuple(presets.CLASS_RANGES),
                  default: str = presets.CLASS_DEFAULT) -> Column:
    """Inclusive numeric ranges to labels; anything outside them, null included, gets ``default``."""
    c = _col(c)
    out = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def share_class_group(c: Column | str) -> Column:
    """Investor group of a participation class."""
    return bucket_ranges(c)


def difference_flag(difference: Column | str) -> Column:
    """1 when a count difference is non-zero, else 0."""
    return (_col(difference) != 0).cast("int")


def difference_label(difference: Column | str) -> Column:
    """'Sin Diferencia' when a count difference is zero, else 'Diferencia'."""
    return F.when(_col(difference) == 0, F.lit(presets.NO_DIFFERENCE)).otherwise(F.lit(presets.DIFFERENCE))


def more_rows_text(larger: str, smaller: str) -> str:
    """Verdict text for a key where the ``larger`` count column holds more rows."""
    return f"El campo {larger} tiene mas registros que el {smaller}"


def classify_counts(left: Column | str, right: Column | str,
                    left_name: str = presets.LEFT_COUNT_NAME,
                    right_name: str = presets.RIGHT_COUNT_NAME) -> Column:
    """Six-way verdict on two counts, first match wins.

    Only the left count null: 'Validar <left>'; only the right null: 'Validar <right>';
    equal: 'sin Diferencia'; left larger or right larger: the 'mas registros' text
    naming the larger column; anything else (both null): 'evaluar'.
    """
    left, right = _col(left), _col(right)
    return (F.when(left.isNull() & right.isNotNull(), F.lit(f"Validar {left_name}"))
            .when(left.isNotNull() & right.isNull(), F.lit(f"Validar {right_name}"))
            .when(left == right, F.lit("sin Diferencia"))
            .when(left > right, F.lit(more_rows_text(left_name, right_name)))
            .when(left < right, F.lit(more_rows_text(right_name, left_name)))
            .otherwise(F.lit("evaluar")))
