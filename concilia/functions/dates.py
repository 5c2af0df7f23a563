"""Date column functions: parsing, serial numbers, record keys and folder labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.parse import ISO_TEXT



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_cutoff_date(c: Column | str) -> Column:
    """Date of a cut-off text: ISO date or date-time text, or day-first ``d/M/yyyy``.

    Returns null for null or any other text (``2024``, ``2024-01-02 noon``) instead of failing the query.
    """
    c = _col(c)
    iso = F.when(c.rlike(ISO_TEXT), c.try_cast("date"))
    return F.coalesce(iso, F.try_to_date(c, "d/M/yyyy"))


def format_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text of a date: ``yyyy-MM-dd``, or ``dd/MM/yyyy`` as spreadsheets show it; null stays null."""
    return F.date_format(_col(c), pattern)


def date_serial(c: Column | str) -> Column:
    """Spreadsheet serial number of a date: days since 1899-12-30 (2024-01-02 is 45293)."""
    return F.datediff(_col(c), F.lit(presets.SERIAL_EPOCH).cast("date"))


def record_key(date: Column | str, fund: Column | str) -> Column:
    """Serial of the date followed by the fund code, no separator (2024-01-02, fund 7 -> '452937').

    The code is cast to a long first so that a decimal code does not print a fraction.
    """
    return F.concat(date_serial(date).cast("string"), _col(fund).cast("long").cast("string"))


def weekday(c: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(c))


def month_label(c: Column | str) -> Column:
    """Two-digit month, underscore and Spanish month name of a date, as in ``01_Enero``."""
    c = _col(c)
    names = F.array(*[F.lit(m) for m in presets.MONTH_NAMES])
    return F.concat(F.lpad(F.month(c).cast("string"), 2, "0"), F.lit("_"), F.element_at(names, F.month(c)))


def day_label(c: Column | str) -> Column:
    """Two-digit day of the month."""
    return F.lpad(F.dayofmonth(_col(c)).cast("string"), 2, "0")


def run_folder(c: Column | str, root: str = presets.REPORT_FOLDER) -> Column:
    """Relative output folder of a run date: ``F-523/2024/01_Enero/17``."""
    c = _col(c)
    return F.concat_ws("/", F.lit(root), F.year(c).cast("string"), month_label(c), day_label(c))


def date_parts(df: DataFrame, date: str, month: str = "mes", year: str = "anho") -> DataFrame:
    """Adds the month and year of ``date``."""
    return df.withColumns({month: F.month(date), year: F.year(date)})


def stamp_run(df: DataFrame, run_ts: _dt.datetime | None = None, name: str = "fecha_proceso") -> DataFrame:
    """Adds one processing timestamp to every row: ``run_ts``, or the query's current time."""
    value = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return df.withColumn(name, value)
