"""Names, labels and code lists of the daily fund report (format 523).

Operators take column names and labels as parameters; this module supplies the
values used by the report so that the jobs in ``concilia.plans`` agree on them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Report cells of the daily fund report in the warehouse.
REPORT_FORMAT = 523
REPORT_TYPE = 77

# Column number (nivel2) -> wide-report column name, in column order.
# 1-5 are identifiers, 6-18 are measures.
REPORT_COLUMNS = {
    1: "tipo_neg",
    2: "sbtipo_neg",
    3: "codigo_neg",
    4: "princ_compar",
    5: "tipo_participa",
    6: "rend_abon",
    7: "precio_cierre",
    8: "num_unid_d_anterior",
    9: "vlr_unid",
    10: "aporte",
    11: "retiro",
    12: "anulac",
    13: "vlr_fondo",
    14: "num_inver",
    15: "rent_dia",
    16: "rent_mes",
    17: "rent_sem",
    18: "rent_anual",
}
WAREHOUSE_MEASURES = [REPORT_COLUMNS[k] for k in range(6, 19)]

# Feed measure fields, in the same order as column numbers 6-18.
FEED_MEASURES = [
    "rendimientos_abonados",
    "precio_cierre_fondo",
    "numero_unidades_fondo_cierre",
    "valor_unidad_operaciones",
    "aportes_recibidos",
    "retiros_redenciones",
    "anulaciones",
    "valor_fondo_cierre_dia_t",
    "numero_inversionistas",
    "rentabilidad_diaria",
    "rentabilidad_mensual",
    "rentabilidad_semestral",
    "rentabilidad_anual",
]

# Feed fields that are integers once typed, and the one that is a long.
FEED_INT_FIELDS = [
    "tipo_entidad",
    "codigo_entidad",
    "tipo_negocio",
    "subtipo_negocio",
    "principal_compartimento",
    "tipo_participacion",
]
FEED_LONG_FIELDS = ["codigo_negocio"]
FEED_TEXT_FIELDS = [
    "nombre_tipo_entidad",
    "nombre_entidad",
    "nombre_tipo_patrimonio",
    "nombre_subtipo_patrimonio",
    "nombre_patrimonio",
]

# Raw feed field order, as published.
FEED_FIELDS = [
    "fecha_corte",
    "tipo_entidad",
    "nombre_tipo_entidad",
    "codigo_entidad",
    "nombre_entidad",
    "tipo_negocio",
    "nombre_tipo_patrimonio",
    "subtipo_negocio",
    "nombre_subtipo_patrimonio",
    "codigo_negocio",
    "nombre_patrimonio",
    "principal_compartimento",
    "tipo_participacion",
    *FEED_MEASURES,
    "fecha_cargue",
]

# Fund status and closed-flag labels; any other code decodes to null.
STATUS_LABELS = {1: "Activo", 2: "Liquidación", 3: "Inactivo"}
CLOSED_LABELS = {0: "Activo", 1: "Cerrado"}
ACTIVE_LABEL = "Activo"
CLOSED_LABEL = "Cerrado"

# Participation class ranges (inclusive) -> investor group; anything else is 'NA'.
CLASS_RANGES = [
    (100, 399, "Clientes inversionistas"),
    (400, 499, "Inversionistas institucionales y/o profesionales"),
    (500, 599, "Clientes inversionistas"),
    (600, 699, "Cuentas omnibus"),
    (700, 799, "Otros inversionistas"),
    (800, 899, "Otros tipos de participaciones"),
]
CLASS_DEFAULT = "NA"

# Statutory holidays (Law 51 of 1983 and the Easter-based feasts), as (month, day, name) or (Easter offset, name).
# Fixed on their date:
FIXED_HOLIDAYS = [
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (7, 20, "Día de la Independencia"),
    (8, 7, "Batalla de Boyacá"),
    (12, 8, "Inmaculada Concepción"),
    (12, 25, "Navidad"),
]
# Moved to the Monday on or after their date:
MONDAY_HOLIDAYS = [
    (1, 6, "Reyes Magos"),
    (3, 19, "San José"),
    (6, 29, "San Pedro y San Pablo"),
    (8, 15, "Asunción de la Virgen"),
    (10, 12, "Día de la Raza"),
    (11, 1, "Todos los Santos"),
    (11, 11, "Independencia de Cartagena"),
]
# Days after Easter Sunday (the last three already moved to their Monday):
EASTER_HOLIDAYS = [
    (-3, "Jueves Santo"),
    (-2, "Viernes Santo"),
    (43, "Ascensión del Señor"),
    (64, "Corpus Christi"),
    (71, "Sagrado Corazón"),
]

# Spanish month names, January first; used in output folder names.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]

# Names of the two count columns; the verdict texts quote them.
LEFT_COUNT_NAME = "cantidad_TeraData"
RIGHT_COUNT_NAME = "cantidad_Datos_Abiertos"

# Difference labels and summary observations of an audit run.
NO_DIFFERENCE = "Sin Diferencia"
DIFFERENCE = "Diferencia"
SUMMARY_DIFFERING_KEYS = "Cantidad de dias con Diferencia"
SUMMARY_MISSING_FROM_WAREHOUSE = "No Registrados en TeraData"
SUMMARY_MISSING_FROM_FEED = "No Registrados en Datos Abiertos"

# Day from which spreadsheet serial numbers count (serial 0).
SERIAL_EPOCH = "1899-12-30"

# Full-history audits start here; the business calendar starts on CALENDAR_START.
HISTORY_START = "2016-01-01"
CALENDAR_START = "2015-01-01"
CALENDAR_END = "2026-12-31"
# Range over which audits and publications can be dated (about 42,000 days).
DATED_FROM = "1984-01-01"
DATED_TO = "2100-12-31"

# Fund codes left out of the warehouse side of the audit.
WAREHOUSE_EXCLUDED_FUNDS = [1]

# Root folder name of the run outputs.
REPORT_FOLDER = "F-523"


@dataclass(frozen=True)
class SideColumns:
    """Where one copy of the report keeps the fields the audit compares."""

    date: str
    fund: str
    entity_type: str
    entity_code: str
    share_class: str

    @property
    def count_key(self) -> list[str]:
        return [self.date, self.fund]

    @property
    def identity(self) -> list[str]:
        return [self.date, self.fund, self.entity_type, self.entity_code, self.share_class]


WAREHOUSE_SIDE = SideColumns("fecha_corte", "codigo_neg", "tipo_entidad", "codigo_entidad", "tipo_participa")
FEED_SIDE = SideColumns("fecha_corte", "codigo_negocio", "tipo_entidad", "codigo_entidad", "tipo_participacion")
