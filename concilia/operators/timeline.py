"""Placing events among a bounded series of moments, such as the runs of a log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_among(df: DataFrame, time: Column | str, marks: DataFrame, mark: str, name: str) -> DataFrame:
    """Adds how many ``marks`` lie at or before ``time`` (``name``) and the first one after it (``name``_next).

    Both are null for a null time.  The marks are looked up by calendar day: the broadcast table has one row per day
    between the first and the last mark, whatever the size of ``df``.
    """
    time = F.col(time) if isinstance(time, str) else time
    first, last = marks.agg(F.date_sub(F.to_date(F.min(mark)), 1), F.date_add(F.to_date(F.max(mark)), 1)).first()
    if first is None:
        return df.withColumn(name, F.when(time.isNotNull(), F.lit(0)).cast("long")).withColumn(f"{name}_next", F.lit(None).cast(marks.schema[mark].dataType))
    by_day = marks.groupBy(F.to_date(mark).alias("__day")).agg(F.sort_array(F.collect_list(mark)).alias("__on_day"))
    days = marks.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("__day")).join(by_day, "__day", "left")
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col("__day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("__before", F.coalesce(F.sum(F.coalesce(F.size("__on_day"), F.lit(0))).over(earlier), F.lit(0)))
            .withColumn("__after", F.min(F.element_at("__on_day", 1)).over(later))
            .withColumn("__on_day", F.coalesce("__on_day", F.array().cast(by_day.schema["__on_day"].dataType))))
    day = F.greatest(F.lit(first), F.least(F.lit(last), F.to_date(time)))
    joined = df.withColumn("__time", time).join(F.broadcast(days), F.when(F.col("__time").isNotNull(), day) == F.col("__day"), "left")
    ahead = F.filter("__on_day", lambda m: m > F.col("__time"))
    return (joined.withColumn(name, F.col("__before") + F.size("__on_day") - F.size(ahead))
            .withColumn(f"{name}_next", F.coalesce(F.try_element_at(ahead, F.lit(1)), F.col("__after")))
            .drop("__time", "__day", "__on_day", "__before", "__after"))
