"""The paged feed source, saved pages and the JDBC period predicates."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from concilia.sources.jdbc import period_predicates
from concilia.sources.rest import PagedFeedReader, read_saved_pages, where_clause

# Made-up feed records for the test; only a few fields are filled.
RECORDS = [
    {"fecha_corte": "2024-01-02T00:00:00.000", "codigo_negocio": "7", "tipo_participacion": "101"},
    {"fecha_corte": "2024-01-02T00:00:00.000", "codigo_negocio": "7", "tipo_participacion": "501"},
    {"fecha_corte": "2024-01-03T00:00:00.000", "codigo_negocio": 8, "tipo_participacion": None},
    {"fecha_corte": "2024-01-03T00:00:00.000", "codigo_negocio": "8"},
    {"fecha_corte": "2024-01-04T00:00:00.000", "codigo_negocio": "9", "nombre_entidad": "  FIDUCIARIA S.A.  "},
]


FIELDS = ["fecha_corte", "codigo_negocio", "tipo_participacion", "nombre_entidad"]
OPTIONS = {"url": "unused", "start": "2023-12-30", "end": "2024-12-31", "pageSize": "2"}


def _fetched(most: int, asked: list | None = None):
    """Serves the records of 2024 in pages of up to ``most``, whatever page size is asked for."""
    def fetch(start, end, limit, offset):
        if asked is not None:
            asked.append((start, end, limit, offset))
        return RECORDS[offset : offset + min(limit, most)] if start == "2024-01-01" else []
    return fetch


@pytest.mark.parametrize("most", [1, 2, 5])
def test_pages_are_read_until_an_empty_page(most):
    asked = []
    reader = PagedFeedReader(OPTIONS, FIELDS, _fetched(most, asked))
    pieces = reader.partitions()
    assert [(p.start, p.end) for p in pieces] == [("2023-12-30", "2023-12-31"), ("2024-01-01", "2024-12-31")]
    rows = [row for piece in pieces for row in reader.read(piece)]
    assert [r[1] for r in rows] == ["7", "7", "8", "8", "9"]
    assert rows[2][2] is None and rows[4][3] == "  FIDUCIARIA S.A.  "
    assert asked[-1][3] == 5 and {a[2] for a in asked} == {2}


def test_a_failed_page_fails_the_read():
    def fetch(start, end, limit, offset):
        if offset:
            raise OSError("page lost")
        return RECORDS[:2]
    reader = PagedFeedReader(OPTIONS, FIELDS, fetch)
    with pytest.raises(OSError):
        list(reader.read(reader.partitions()[0]))


@pytest.mark.parametrize("missing", ["url", "start", "end"])
def test_the_range_must_be_given(missing):
    with pytest.raises(ValueError, match=missing):
        PagedFeedReader({k: v for k, v in OPTIONS.items() if k != missing}, FIELDS)


def _save(pages: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, body in pages.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    return folder


def test_saved_pages_are_read_and_ingested(spark):
    from concilia.plans.reconcile import feed_ingest

    folder = _save({"2024/0.json": json.dumps(RECORDS[:3]), "2024/3.json": json.dumps(RECORDS[3:]), "2025/0.json": "[]"})
    pages = read_saved_pages(spark, folder)
    assert len(pages.columns) == 27 and pages.count() == 5
    typed = feed_ingest(spark, "", tempfile.mkdtemp(prefix="run-", dir="/tmp"), raw=pages)
    assert sorted(r.codigo_negocio for r in typed.collect()) == [7, 7, 8, 8, 9]


def test_a_broken_saved_page_fails_the_read(spark):
    # A deliberately broken page, made up for the test.
    with pytest.raises(Exception):
        read_saved_pages(spark, _save({"0.json": json.dumps(RECORDS), "1.json": "{not json"})).collect()


def test_year_pieces_and_filters():
    preds = period_predicates("fecha_corte", "2016-03-15", "2018-03-05")
    assert preds == ["fecha_corte BETWEEN DATE '2016-03-15' AND DATE '2016-12-31'",
                     "fecha_corte BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'",
                     "fecha_corte BETWEEN DATE '2018-01-01' AND DATE '2018-03-05'"]
    assert where_clause("2024-01-01", "2024-01-31") == \
        "fecha_corte >= '2024-01-01T00:00:00' and fecha_corte <= '2024-01-31T23:59:59'"
