"""Which feed texts are accepted, and which field sends a record to quarantine.  All texts are made up for the test."""

import pytest

from concilia import presets
from concilia.sources.feed import quarantined_feed, typed_feed

GOOD = {"fecha_corte": "2024-01-02T00:00:00.000", "codigo_negocio": "7", "tipo_entidad": "5"}
ACCEPTED = [("codigo_negocio", "5.0"), ("codigo_negocio", " 12 "), ("tipo_entidad", "-3.000"), ("fecha_corte", "02/01/2024"),
            ("fecha_corte", "2024-01-02"), ("fecha_cargue", "2024-01-04T06:12:33.000"), ("valor_fondo_cierre_dia_t", "1.25")]
REJECTED = [("codigo_negocio", "5.0000004"), ("codigo_negocio", "1e3"), ("tipo_entidad", "5.5"), ("tipo_entidad", "99999999999"),
            ("fecha_corte", "2024-01-02Tgarbage"), ("fecha_corte", "2024-01"), ("fecha_corte", "2024-02-30"), ("codigo_negocio", None),
            ("fecha_cargue", "2024-01-04 noon"), ("valor_fondo_cierre_dia_t", "N/D")]


@pytest.fixture(scope="module")
def reasons(spark):
    rows = [{**GOOD, field: text, "nombre_entidad": str(i)} for i, (field, text) in enumerate(ACCEPTED + REJECTED)]
    raw = spark.createDataFrame([tuple(r.get(f) for f in presets.FEED_FIELDS) for r in rows], ", ".join(f"{f} string" for f in presets.FEED_FIELDS))
    out = {int(r.nombre_entidad): None for r in typed_feed(raw).select("nombre_entidad").collect()}
    return out | {int(r.nombre_entidad): r.motivo for r in quarantined_feed(raw).collect()}


def test_each_text_is_accepted_or_named_as_the_reason(reasons):
    assert [reasons[i] for i in range(len(ACCEPTED))] == [None] * len(ACCEPTED)
    assert [reasons[len(ACCEPTED) + i] for i in range(len(REJECTED))] == [field for field, _ in REJECTED]
