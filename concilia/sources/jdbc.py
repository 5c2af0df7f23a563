"""Reading the report from a remote SQL warehouse over JDBC, in parallel by date ranges.

The warehouse runs the report query; Spark reads its result with one JDBC
partition (one connection, one query) per calendar-year piece of the window,
so a long history is extracted in parallel instead of one year after another.
The JDBC driver of the warehouse must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from concilia.operators.calendar import year_periods


def read_sql(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
             fetch_size: int = 10000) -> DataFrame:
    """Runs ``query`` on the warehouse at ``url`` and returns its rows (one partition)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def period_predicates(date_column: str, start: str, end: str) -> list[str]:
    """One ``WHERE`` predicate per calendar-year piece of ``[start, end]``; together they tile the range."""
    return [f"{date_column} BETWEEN DATE '{lo}' AND DATE '{hi}'" for lo, hi in year_periods(start, end)]


def read_sql_by_period(spark: SparkSession, url: str, table: str, date_column: str, start: str, end: str,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reads ``table`` (a table name or a parenthesised query with an alias) one year per partition."""
    props = {"fetchsize": "10000", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=period_predicates(date_column, start, end), properties=props)


def remote_report(spark: SparkSession, url: str, report_query: str, start: str, end: str,
                  properties: Mapping[str, str] | None = None, date_column: str = "fecha_corte") -> DataFrame:
    """The warehouse's report query over ``[start, end]``, read in parallel by calendar year.

    ``report_query`` must expose ``date_column``; it is wrapped as a derived table
    and each partition adds its own date range, so the warehouse prunes by date.
    """
    return read_sql_by_period(spark, url, f"({report_query}) report", date_column, start, end, properties)
