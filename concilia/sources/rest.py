"""Reading the open-data feed from its REST API, page by page, as a Spark data source.

The API pages with ``$limit`` and ``$offset`` and filters with ``$where``.  The
reader asks for a stable ``$order`` (offset paging without one may skip or
repeat records), advances by the number of records received and stops at the
first empty page.  Each calendar-year piece of the requested range is one input
partition, read on an executor, so years are fetched in parallel; the number of
pieces bounds the load put on the server.  A failed request fails the task
(and, after Spark's retries, the read) instead of looking like the end of the
feed.  Every field is returned as text, as published; JSON null or an absent
field is null.

Pages saved earlier from the API are read with ``read_saved_pages``.

Usage::

    register_paged_feed(spark)
    df = (spark.read.format("paged_feed").option("url", url)
          .option("start", "2016-01-01").option("end", "2025-12-31").load())
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from concilia import presets
from concilia.operators.calendar import year_periods
from concilia.sources.tables import FEED_RAW_SCHEMA

Page = list[dict]
Fetcher = Callable[[str, str, int, int], Page]

#: Records per page: a worker decodes one page at a time, about a kilobyte per record.
PAGE_SIZE = 50_000


def where_clause(start: str, end: str, date_field: str = "fecha_corte") -> str:
    """The API filter of a piece: the whole first and last day included."""
    return f"{date_field} >= '{start}T00:00:00' and {date_field} <= '{end}T23:59:59'"


def http_fetcher(url: str, order: str, timeout: float = 300.0) -> Fetcher:
    """Fetches one page from the API; any HTTP or decoding error raises."""
    def fetch(start: str, end: str, limit: int, offset: int) -> Page:
        query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order,
                                        "$where": where_clause(start, end)})
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return json.load(resp)
    return fetch


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records of pages saved from the API (JSON arrays in files anywhere below ``folder``), as text fields.

    A page that is not valid JSON fails the read.
    """
    return (spark.read.schema(FEED_RAW_SCHEMA).options(multiLine="true", recursiveFileLookup="true", mode="FAILFAST")
            .json(folder))


def _text(v) -> str | None:
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


class YearPiece(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__(f"{start}_{end}")
        self.start, self.end = start, end


class PagedFeedReader(DataSourceReader):
    """Reads each calendar year page by page until an empty page; ``fetch`` replaces the HTTP call."""

    def __init__(self, options: dict, fields: list[str], fetch: Fetcher | None = None):
        missing = {"url", "start", "end"} - set(options)
        if missing:
            raise ValueError(f"paged_feed needs the options {sorted(missing)}")
        self.fields = fields
        self.start, self.end = options["start"], options["end"]
        self.page_size = int(options.get("pagesize", options.get("pageSize", PAGE_SIZE)))
        self.fetch = fetch or http_fetcher(options["url"], options.get("order", ":id"))

    def partitions(self) -> list[YearPiece]:
        return [YearPiece(lo, hi) for lo, hi in year_periods(self.start, self.end)]

    def read(self, partition: YearPiece) -> Iterator[tuple]:
        offset = 0
        while page := self.fetch(partition.start, partition.end, self.page_size, offset):
            for record in page:
                yield tuple(_text(record.get(f)) for f in self.fields)
            offset += len(page)


class PagedFeedSource(DataSource):
    """The feed's REST API as a batch source named ``paged_feed``."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return ", ".join(f"{f} string" for f in presets.FEED_FIELDS)

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(dict(self.options), [f.name for f in schema.fields])


def register_paged_feed(spark) -> None:
    """Registers the ``paged_feed`` source and makes its reader importable on the workers."""
    from concilia.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PagedFeedSource)
