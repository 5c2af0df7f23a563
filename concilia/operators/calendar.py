"""Business-day calendar operators.

A business day is neither Saturday, Sunday nor a holiday.  For every calendar
day ``ord(d)`` is 1 plus the number of business days from the calendar's first
day up to the day before ``d``; a non-business day therefore shares the ordinal
of the next business day.  Moving ``n`` business days is then a lookup of the
business day whose ordinal is ``ord(d) + n``: two equi-joins against the
calendar, which is broadcast.  Its size is bounded by the number of days in its
range (366 rows a year), whatever the size of the table being shifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from concilia import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def easter_sundays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Easter Sunday (``easter``) of every year (``y``), by the Meeus/Jones/Butcher formula in plain integer arithmetic."""
    return (spark.range(first_year, last_year + 1).selectExpr("int(id) AS y", "id % 19 AS a", "id DIV 100 AS b", "id % 100 AS c")
            .selectExpr("*", "(19 * a + b - b DIV 4 - (b - (b + 8) DIV 25 + 1) DIV 3 + 15) % 30 AS h")
            .selectExpr("*", "(32 + 2 * (b % 4) + 2 * (c DIV 4) - h - c % 4) % 7 AS l")
            .selectExpr("y", "h + l - 7 * ((a + 11 * h + 22 * l) DIV 451) + 114 AS n")
            .selectExpr("y", "make_date(y, int(n DIV 31), int(n % 31 + 1)) AS easter"))


def statutory_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Statutory holidays (fecha, nombre) of the years ``first_year`` to ``last_year``.

    Fixed dates, dates moved to the Monday on or after them, and feasts at fixed
    offsets from Easter.  Two rules can fall on one date; both rows are kept.
    """
    years = easter_sundays(spark, first_year, last_year)
    fixed = [F.struct(F.make_date("y", F.lit(mo), F.lit(dd)).alias("fecha"), F.lit(n).alias("nombre"))
             for mo, dd, n in presets.FIXED_HOLIDAYS]
    monday = [F.struct(F.next_day(F.date_sub(F.make_date("y", F.lit(mo), F.lit(dd)), 1), "Mon").alias("fecha"),
                       F.lit(n).alias("nombre")) for mo, dd, n in presets.MONDAY_HOLIDAYS]
    moved = [F.struct(F.date_add("easter", off).alias("fecha"), F.lit(n).alias("nombre"))
             for off, n in presets.EASTER_HOLIDAYS]
    return years.select(F.inline(F.array(*fixed, *monday, *moved)))


def business_calendar(spark: SparkSession, holidays: DataFrame | None = None,
                      first_day: str = presets.CALENDAR_START, last_day: str = presets.CALENDAR_END,
                      holiday_date: str = "fecha") -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day``: fecha, es_habil, ordinal.

    ``holidays`` is any table with a date column; without one the statutory
    holidays of the calendar's years are used.  A holiday listed twice (two
    rules on one date) counts once.  The running sum has no partition key, which
    is fine here: the calendar holds a few thousand rows however large the
    audited tables are.
    """
    if holidays is None:
        holidays = statutory_holidays(spark, int(first_day[:4]), int(last_day[:4]))
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("fecha"))
    hol = holidays.select(F.col(holiday_date).cast("date").alias("fecha")).distinct().withColumn("__hol", F.lit(True))
    flagged = days.join(F.broadcast(hol), "fecha", "left").select(
        "fecha", ((F.weekday("fecha") < 5) & F.col("__hol").isNull()).alias("es_habil"))
    before = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    ordinal = (F.lit(1) + F.coalesce(F.sum(F.col("es_habil").cast("long")).over(before), F.lit(0))).cast("long")
    return flagged.withColumn("ordinal", ordinal)


def flag_business_days(df: DataFrame, date: str, cal: DataFrame, out: str = "es_habil") -> DataFrame:
    """Adds whether ``date`` is a business day (null for a null date).

    Days outside the calendar's range raise an error rather than being guessed.
    """
    c = cal.select(F.col("fecha").alias("__d"), F.col("es_habil").alias("__h"))
    joined = df.join(F.broadcast(c), F.col(date) == F.col("__d"), "left")
    flag = F.when(F.col(date).isNotNull() & F.col("__h").isNull(),
                  F.raise_error(F.lit("date outside the business calendar"))).otherwise(F.col("__h"))
    return joined.withColumn(out, flag.cast("boolean")).drop("__d", "__h")


def _shift(df: DataFrame, date: Column, n: Column, cal: DataFrame, out: str, sign: int) -> DataFrame:
    uid = f"__{out}"
    start = cal.select(F.col("fecha").alias(f"{uid}_d"), F.col("ordinal").alias(f"{uid}_o"))
    target = cal.where("es_habil").select(F.col("ordinal").alias(f"{uid}_t"), F.col("fecha").alias(f"{uid}_r"))
    tmp = df.withColumn(f"{uid}_in", date).withColumn(f"{uid}_n", n)
    j = tmp.join(F.broadcast(start), F.col(f"{uid}_in") == F.col(f"{uid}_d"), "left")
    j = j.withColumn(f"{uid}_want", F.col(f"{uid}_o") + F.lit(sign) * F.col(f"{uid}_n"))
    j = j.join(F.broadcast(target), F.col(f"{uid}_want") == F.col(f"{uid}_t"), "left")
    known = F.col(f"{uid}_in").isNotNull() & F.col(f"{uid}_n").isNotNull()
    result = F.when(known & F.col(f"{uid}_r").isNull(),
                    F.raise_error(F.lit("business-day shift outside the business calendar"))
                    ).otherwise(F.col(f"{uid}_r"))
    helper = [c for c in j.columns if c.startswith(uid)]
    return j.withColumn(out, result.cast("date")).drop(*helper)


def add_business_days(df: DataFrame, date: Column | str, n: Column | str, cal: DataFrame,
                      out: str = "resultado") -> DataFrame:
    """Adds the business day ``n >= 0`` business days after ``date``, rolling a non-business day forward first.

    ``n = 0`` keeps a business day and gives the next business day otherwise;
    Saturday + 1 is Tuesday in a plain week.  Null in gives null out; a negative
    ``n`` raises.
    """
    n = _col(n)
    checked = F.when(n < 0, F.raise_error(F.lit("add_business_days needs n >= 0"))).otherwise(n)
    return _shift(df, _col(date), checked, cal, out, 1)


def subtract_business_days(df: DataFrame, date: Column | str, n: Column | str, cal: DataFrame,
                           out: str = "resultado") -> DataFrame:
    """Adds the ``n``-th business day strictly before ``date``, ``n >= 1``.

    Saturday - 1 is Friday.  Not the inverse of :func:`add_business_days` on
    non-business days.  Null in gives null out; ``n < 1`` raises.
    """
    n = _col(n)
    checked = F.when(n < 1, F.raise_error(F.lit("subtract_business_days needs n >= 1"))).otherwise(n)
    return _shift(df, _col(date), checked, cal, out, -1)


def cutoff_window(df: DataFrame, run_date: str, cal: DataFrame, lag: int = 2,
                  start: str = "inicio", end: str = "fin") -> DataFrame:
    """Adds the cut-off dates a daily run audits: from the day after T-(lag+1) to T-lag.

    T-n is the n-th business day before the run date, so the weekend and holidays
    just before T-lag are audited together with it.
    """
    out = subtract_business_days(df, run_date, F.lit(lag), cal, end)
    out = subtract_business_days(out, run_date, F.lit(lag + 1), cal, "__before")
    return out.withColumn(start, F.date_add("__before", 1)).drop("__before")


def run_window(df: DataFrame, run_date: str, cal: DataFrame, history_start: str = presets.HISTORY_START,
               lag: int = 2, mode: str = "modo", start: str = "inicio", end: str = "fin") -> DataFrame:
    """Labels each run date with what it audits.

    Non-business day: 'skip' with no range.  Friday: 'full', from ``history_start``
    to T-lag.  Monday to Thursday: 'daily', the :func:`cutoff_window`.
    """
    flagged = flag_business_days(df, run_date, cal, "__habil")
    win = cutoff_window(flagged, run_date, cal, lag, "__ini", "__fin")
    is_full = F.weekday(run_date) == 4
    label = (F.when(F.col(run_date).isNull(), F.lit(None))
             .when(~F.col("__habil"), F.lit("skip"))
             .when(is_full, F.lit("full"))
             .otherwise(F.lit("daily")))
    return (win.withColumn(mode, label)
            .withColumn(start, F.when(F.col(mode) == "full", F.lit(history_start).cast("date"))
                        .when(F.col(mode) == "daily", F.col("__ini")))
            .withColumn(end, F.when(F.col(mode).isin("full", "daily"), F.col("__fin")))
            .drop("__habil", "__ini", "__fin"))


def split_by_year(df: DataFrame, start: str, end: str, out_start: str = "periodo_inicio",
                  out_end: str = "periodo_fin") -> DataFrame:
    """One row per calendar year touched by ``[start, end]``, clipped to the range.

    A range whose start is after its end gives no rows; the pieces tile the range.
    """
    valid = df.where(F.col(start) <= F.col(end))
    years = valid.withColumn("__y", F.explode(F.sequence(F.year(start), F.year(end))))
    return (years.withColumn(out_start, F.greatest(F.col(start), F.make_date("__y", F.lit(1), F.lit(1))))
            .withColumn(out_end, F.least(F.col(end), F.make_date("__y", F.lit(12), F.lit(31))))
            .drop("__y"))


def year_periods(start: str, end: str) -> list[tuple[str, str]]:
    """Calendar-year pieces of an inclusive range of ISO dates, for one read per piece."""
    import datetime as _dt

    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    out = []
    for y in range(s.year, e.year + 1):
        lo, hi = max(s, _dt.date(y, 1, 1)), min(e, _dt.date(y, 12, 31))
        if lo <= hi:
            out.append((lo.isoformat(), hi.isoformat()))
    return out
