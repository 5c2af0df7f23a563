"""The warehouse side of the audit: from the one-value-per-row star to the wide daily report.

``wide_report`` joins the fact table to its three dimensions, keeps the cells of
the daily fund report, pivots the 18 report columns with conditional sums (one
shuffle), joins the fund registry and decodes the labels.  The date window is
applied to the day dimension, and its ``tie_id`` bounds are also pushed to the
fact scan, so Parquet row groups and partitions outside the window are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.dates import date_parts, date_serial, record_key
from concilia.functions.labels import decode_labels, effective_status, share_class_group
from concilia.operators.aggregates import pivot_attributes
from concilia.operators.calendar import year_periods
from concilia.operators.filters import exclude_codes, filter_window, select_report
from concilia.operators.joins import join_registry, star_join, unmatched_rows
from concilia.session import output_root, stored
from concilia.sources.delimited import write_delimited
from concilia.sources.tables import read_table

import os

PIVOT_GROUP = ["fecha", "anno", "nombre_mes", "tipo_entidad", "nombre_tipo_entidad", "codigo_entidad",
               "nombre_entidad", "nivel4"]

WIDE_REPORT_COLUMNS = [
    "fecha_corte", "tipo_entidad", "nombre_tipo_entidad", "codigo_entidad", "nombre_entidad",
    "tipo_patrimonio", "nombre_tipo_patrimonio", "subtipo_patrimonio", "estado", "descrip_estado",
    "cerrado", "descrip_cerrado", "fecha_hasta_trans", "estado_real", "codigo_neg", "princ_compar",
    "tipo_participa", "descrip_tip_pat", *presets.WAREHOUSE_MEASURES,
]

NORMALIZED_COLUMNS = [*WIDE_REPORT_COLUMNS, "mes", "anho", "fecha_num", "key"]


def report_facts(fact: DataFrame, cells: DataFrame, days: DataFrame, entities: DataFrame,
                 start: str | None = None, end: str | None = None,
                 report_format: int = presets.REPORT_FORMAT, report_type: int = presets.REPORT_TYPE,
                 tie_bounds: tuple | None = None) -> DataFrame:
    """Facts of the daily fund report joined to their day, entity and cell position.

    Facts of other formats or report types, and facts without a matching day or
    entity, drop.  With a window, the fact scan also gets the range of ``tie_id``
    of the window's days (two scalars from the small day table, or ``tie_bounds``
    when the caller already has them), which Parquet uses to skip row groups and
    partitions; the join still decides membership exactly.
    """
    report_cells = select_report(cells, report_format, report_type).select("inm_id", "nivel2", "nivel4")
    window_days = filter_window(days, "fecha", start, end)
    facts = fact.select("inm_id", "tie_id", "ent_id", "valor")
    if start is not None or end is not None:
        lo, hi = tie_bounds if tie_bounds is not None else window_days.agg(F.min("tie_id"), F.max("tie_id")).first()
        if lo is None:
            facts = facts.where(F.lit(False))
        else:
            facts = facts.where(F.col("tie_id").between(lo, hi))
    return star_join(facts, report_cells, window_days, entities)


def year_tie_bounds(days: DataFrame, pieces: list[tuple[str, str]]) -> dict[tuple[str, str], tuple]:
    """``tie_id`` range of the days of every piece, in one aggregation over the day table (one row per piece)."""
    if not pieces:
        return {}
    label = None
    for lo, hi in pieces:
        cond = F.col("fecha").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        value = F.lit(f"{lo}_{hi}")
        label = F.when(cond, value) if label is None else label.when(cond, value)
    rows = (days.select(label.alias("piece"), "tie_id").where(F.col("piece").isNotNull())
            .groupBy("piece").agg(F.min("tie_id").alias("lo"), F.max("tie_id").alias("hi")).collect())
    found = {r["piece"]: (r["lo"], r["hi"]) for r in rows}
    return {(lo, hi): found.get(f"{lo}_{hi}", (None, None)) for lo, hi in pieces}


def pivot_report_cells(facts: DataFrame) -> DataFrame:
    """One wide row per (day, entity, report row); column k is the sum of the facts of cell k.

    Nulls group together; a column with no facts is null; columns past 18 are ignored.
    """
    return pivot_attributes(facts, PIVOT_GROUP, "nivel2", "valor", presets.REPORT_COLUMNS)


def wide_report(pivot: DataFrame, registry: DataFrame,
                excluded_funds: list[int] = presets.WAREHOUSE_EXCLUDED_FUNDS) -> DataFrame:
    """The 31-column daily report: pivot rows joined to the fund registry, labels decoded.

    A report row pairs with every registry row equal on entity type, entity code,
    fund subtype and fund code (nulls never match); unmatched rows vanish.  Rows
    whose fund code is null or in ``excluded_funds`` are dropped after the pivot,
    because the fund code is itself a pivoted sum.  An identifier sum outside
    its integer type (repeated facts can inflate it) becomes null instead of
    failing the whole report.
    """
    joined = join_registry(pivot, registry, [("tipo_entidad", "tipo_entidad"), ("codigo_entidad", "codigo_entidad"),
                                             ("sbtipo_neg", "subtipo_patrimonio"), ("codigo_neg", "codigo_patrimonio")])
    kept = exclude_codes(joined, "codigo_neg", excluded_funds)
    r = registry
    return kept.select(
        pivot["fecha"].alias("fecha_corte"),
        pivot["tipo_entidad"], pivot["nombre_tipo_entidad"], pivot["codigo_entidad"], pivot["nombre_entidad"],
        pivot["tipo_neg"].try_cast("int").alias("tipo_patrimonio"),
        r["nombre_tipo_patrimonio"],
        pivot["sbtipo_neg"].try_cast("int").alias("subtipo_patrimonio"),
        r["estado"],
        decode_labels(r["estado"], presets.STATUS_LABELS).alias("descrip_estado"),
        r["cerrado"],
        decode_labels(r["cerrado"], presets.CLOSED_LABELS).alias("descrip_cerrado"),
        r["fecha_hasta_trans"],
        effective_status(pivot["fecha"], r["fecha_hasta_trans"]).alias("estado_real"),
        pivot["codigo_neg"].try_cast("long").alias("codigo_neg"),
        pivot["princ_compar"].try_cast("int").alias("princ_compar"),
        pivot["tipo_participa"].try_cast("int").alias("tipo_participa"),
        share_class_group(pivot["tipo_participa"].try_cast("int")).alias("descrip_tip_pat"),
        *[pivot[m] for m in presets.WAREHOUSE_MEASURES],
    )


def normalize_report(report: DataFrame) -> DataFrame:
    """Adds mes, anho, fecha_num (spreadsheet serial) and key, as the audit compares them."""
    return date_parts(report.select(*WIDE_REPORT_COLUMNS), "fecha_corte").select(
        "*", date_serial("fecha_corte").alias("fecha_num"), record_key("fecha_corte", "codigo_neg").alias("key"))


# --- jobs over a folder of tables -------------------------------------------------------------


def _star(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "insumo_entidad"), read_table(spark, data_dir, "insumos"),
            read_table(spark, data_dir, "tiempo"), read_table(spark, data_dir, "entidades"))


def build_pivot(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                tie_bounds: tuple | None = None) -> DataFrame:
    """Pivoted report cells over a date window, before the registry join."""
    return pivot_report_cells(report_facts(*_star(spark, data_dir), start=start, end=end, tie_bounds=tie_bounds))


def build_wide_report(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None, tie_bounds: tuple | None = None) -> DataFrame:
    """The wide report over ``[start, end]`` (open bounds: all dates), read from ``data_dir``."""
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    return wide_report(build_pivot(spark, data_dir, start, end, tie_bounds), registry)


def wide_report_pieces(spark: SparkSession, data_dir: str, periods: list[tuple[str, str]]) -> list[DataFrame]:
    """The wide report of each period, each its own scan with its own pushed ``tie_id`` range.

    The source tables are opened once and every piece is derived from them.
    """
    fact, cells, days, entities = _star(spark, data_dir)
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    bounds = year_tie_bounds(days, periods)
    return [wide_report(pivot_report_cells(report_facts(fact, cells, days, entities, lo, hi,
                                                        tie_bounds=bounds[(lo, hi)])), registry)
            for lo, hi in periods]


def wide_report_by_year(spark: SparkSession, data_dir: str, start: str = presets.HISTORY_START,
                        end: str = "2025-12-31") -> DataFrame:
    """The wide report over a long history, read one calendar-year piece at a time and stacked.

    Each piece is its own scan with its own pushed ``tie_id`` range; cutting by
    year neither adds, drops nor repeats a row.
    """
    pieces = wide_report_pieces(spark, data_dir, year_periods(start, end))
    if not pieces:
        return build_wide_report(spark, data_dir, start, end)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def wide_report_build(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Builds the wide report, writes it as a Parquet table and returns the written table."""
    path = os.path.join(output_root(spark, output_dir), "tables", "wide_report")
    build_wide_report(spark, data_dir, start, end).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def warehouse_extract_by_year(spark: SparkSession, data_dir: str, start: str = presets.HISTORY_START,
                              end: str = "2025-12-31") -> DataFrame:
    """The warehouse side for a long history, extracted one calendar year at a time."""
    return wide_report_by_year(spark, data_dir, start, end)


def select_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the daily fund report with their day, entity and cell position."""
    facts = report_facts(*_star(spark, data_dir))
    return facts.select("fecha", "ent_id", "tipo_entidad", "codigo_entidad", "nivel4", "nivel2", "valor")


def pivot_report_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts pivoted to one wide row per day, entity and report row."""
    return build_pivot(spark, data_dir)


def unregistered_rows(pivot: DataFrame, registry: DataFrame) -> DataFrame:
    """Pivot rows that no registry row places (nulls never match); the report drops them."""
    pairs = [("tipo_entidad", "tipo_entidad"), ("codigo_entidad", "codigo_entidad"),
             ("sbtipo_neg", "subtipo_patrimonio"), ("codigo_neg", "codigo_patrimonio")]
    return unmatched_rows(pivot, registry, pairs, null_safe=False)


def unregistered_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report rows that the fund registry cannot place."""
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    rows = unregistered_rows(build_pivot(spark, data_dir), registry)
    return rows.select("fecha", "tipo_entidad", "codigo_entidad", "nivel4", "sbtipo_neg", "codigo_neg")


def registry_subtype_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped report rows whose fund is registered for the entity under another subtype.

    ``subtipo_registro`` is the smallest registered subtype that differs from the
    reported one.
    """
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    rows = unregistered_rows(build_pivot(spark, data_dir), registry).select(
        "fecha", "tipo_entidad", "codigo_entidad", "nivel4", "sbtipo_neg", "codigo_neg")
    reg = registry.select(F.col("tipo_entidad").alias("__te"), F.col("codigo_entidad").alias("__ce"),
                          F.col("codigo_patrimonio").alias("__cp"), F.col("subtipo_patrimonio").alias("__sp"))
    cond = ((F.col("tipo_entidad") == F.col("__te")) & (F.col("codigo_entidad") == F.col("__ce"))
            & (F.col("codigo_neg") == F.col("__cp")) & (F.col("sbtipo_neg") != F.col("__sp")))
    keys = ["fecha", "tipo_entidad", "codigo_entidad", "nivel4", "sbtipo_neg"]
    return rows.join(reg, cond, "inner").groupBy(*keys).agg(F.min("__sp").alias("subtipo_registro"))


def registry_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys held by more than one registry row (nulls equal)."""
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    key = ["tipo_entidad", "codigo_entidad", "subtipo_patrimonio", "codigo_patrimonio"]
    full = F.struct(*registry.columns)
    return (registry.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct(full).alias("variantes"))
            .where(F.col("filas") > 1))


def repeated_fact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact cells (inm_id, tie_id, ent_id) loaded more than once, any report."""
    fact = read_table(spark, data_dir, "insumo_entidad")
    return (fact.groupBy("inm_id", "tie_id", "ent_id")
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("valor").alias("valores"),
                 F.sum("valor").cast("decimal(38,6)").alias("suma"))
            .where(F.col("filas") > 1))


def fund_status_labels(spark: SparkSession, data_dir: str, on_date: str = "2025-12-31") -> DataFrame:
    """Each registry row's status labels and its effective state on ``on_date``."""
    registry = read_table(spark, data_dir, "patrimonios_autonomos")
    return registry.select(
        "codigo_patrimonio", "estado",
        decode_labels("estado", presets.STATUS_LABELS).alias("descrip_estado"),
        "cerrado",
        decode_labels("cerrado", presets.CLOSED_LABELS).alias("descrip_cerrado"),
        "fecha_hasta_trans",
        effective_status(F.lit(on_date).cast("date"), F.col("fecha_hasta_trans")).alias("estado_real"),
    )


def closed_fund_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds that kept reporting after their registry end date, with the first and last such report."""
    report = build_wide_report(spark, data_dir)
    return (report.where(F.col("estado_real") == presets.CLOSED_LABEL)
            .groupBy("codigo_neg", "fecha_hasta_trans")
            .agg(F.min("fecha_corte").alias("primera"), F.max("fecha_corte").alias("ultima"),
                 F.count(F.lit(1)).alias("filas")))


def entity_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities held under more than one ``ent_id`` (a renamed entity), with when each id reported.

    The report groups by entity name, so on the rename day an entity's rows move
    to a new group; this lists each id of such an entity with its name and the
    first and last day, and number, of its daily-report facts (null dates and 0
    when an id has none).
    """
    fact, cells, days, entities = _star(spark, data_dir)
    keys = ["tipo_entidad", "codigo_entidad"]
    shared = entities.groupBy(*keys).agg(F.count_distinct("ent_id").alias("__ids")).where(F.col("__ids") > 1)
    renamed = entities.join(shared, keys, "left_semi")
    facts = (fact.join(select_report(cells).select("inm_id"), "inm_id", "left_semi")
             .join(days.select("tie_id", "fecha"), "tie_id")
             .join(renamed.select("ent_id"), "ent_id", "left_semi")
             .groupBy("ent_id").agg(F.min("fecha").alias("primera"), F.max("fecha").alias("ultima"),
                                    F.count(F.lit(1)).alias("hechos")))
    return (renamed.join(facts, "ent_id", "left").fillna(0, ["hechos"])
            .select("tipo_entidad", "codigo_entidad", "ent_id", "nombre_entidad", "primera", "ultima", "hechos"))


def normalize_warehouse(spark: SparkSession, data_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """The warehouse side with date parts, serial and record key added."""
    return normalize_report(build_wide_report(spark, data_dir, start, end))


def export_order(report: DataFrame) -> DataFrame:
    """The report's published order: date, entity type, type name, entity code, fund type; nulls first."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in
                            ["fecha_corte", "tipo_entidad", "nombre_tipo_entidad", "codigo_entidad",
                             "tipo_patrimonio"]])


def report_export_sorted(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Writes the report in its published order as one pipe-separated file set and returns the ordered rows.

    The sort is a range-partitioned global sort, so part files follow each other
    in order and no single task sorts the whole report.  The report is built once.
    """
    ordered = export_order(stored(build_wide_report(spark, data_dir, start, end), "report"))
    path = os.path.join(output_root(spark, output_dir), "exports", "wide_report_sorted")
    write_delimited(ordered, path)
    return ordered


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_PIVOT_SUMS_SQL = ",\n    ".join(
    f"CAST(SUM(CASE WHEN i.nivel2 = {k} THEN f.valor END) AS DECIMAL(38,6)) AS {n}"
    for k, n in presets.REPORT_COLUMNS.items())

PIVOT_REPORT_CELLS_SQL = f"""
SELECT t.fecha, t.anno, t.nombre_mes, e.tipo_entidad, e.nombre_tipo_entidad, e.codigo_entidad,
    e.nombre_entidad, i.nivel4,
    {_PIVOT_SUMS_SQL}
FROM insumo_entidad f
JOIN insumos i ON i.inm_id = f.inm_id
JOIN tiempo t ON t.tie_id = f.tie_id
JOIN entidades e ON e.ent_id = f.ent_id
WHERE i.nivel1 = {presets.REPORT_FORMAT} AND i.tipo_informe = {presets.REPORT_TYPE}
GROUP BY t.fecha, t.anno, t.nombre_mes, e.tipo_entidad, e.nombre_tipo_entidad, e.codigo_entidad,
    e.nombre_entidad, i.nivel4
"""

_MEASURES_SQL = ", ".join(f"p.{m}" for m in presets.WAREHOUSE_MEASURES)

WIDE_REPORT_SQL = f"""
SELECT p.fecha AS fecha_corte, p.tipo_entidad, p.nombre_tipo_entidad, p.codigo_entidad, p.nombre_entidad,
    TRY_CAST(trunc(p.tipo_neg) AS INTEGER) AS tipo_patrimonio, n.nombre_tipo_patrimonio,
    TRY_CAST(trunc(p.sbtipo_neg) AS INTEGER) AS subtipo_patrimonio, n.estado,
    CASE n.estado WHEN 1 THEN 'Activo' WHEN 2 THEN 'Liquidación' WHEN 3 THEN 'Inactivo' END AS descrip_estado,
    n.cerrado,
    CASE n.cerrado WHEN 0 THEN 'Activo' WHEN 1 THEN 'Cerrado' END AS descrip_cerrado,
    n.fecha_hasta_trans,
    CASE WHEN p.fecha <= n.fecha_hasta_trans OR n.fecha_hasta_trans IS NULL THEN 'Activo' ELSE 'Cerrado' END
        AS estado_real,
    TRY_CAST(trunc(p.codigo_neg) AS BIGINT) AS codigo_neg,
    TRY_CAST(trunc(p.princ_compar) AS INTEGER) AS princ_compar,
    TRY_CAST(trunc(p.tipo_participa) AS INTEGER) AS tipo_participa,
    CASE
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 100 AND 399 THEN 'Clientes inversionistas'
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 400 AND 499 THEN 'Inversionistas institucionales y/o profesionales'
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 500 AND 599 THEN 'Clientes inversionistas'
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 600 AND 699 THEN 'Cuentas omnibus'
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 700 AND 799 THEN 'Otros inversionistas'
        WHEN TRY_CAST(trunc(p.tipo_participa) AS INTEGER) BETWEEN 800 AND 899 THEN 'Otros tipos de participaciones'
        ELSE 'NA' END AS descrip_tip_pat,
    {_MEASURES_SQL}
FROM ({PIVOT_REPORT_CELLS_SQL}) p
JOIN patrimonios_autonomos n
  ON n.tipo_entidad = p.tipo_entidad AND n.codigo_entidad = p.codigo_entidad
 AND n.subtipo_patrimonio = p.sbtipo_neg AND n.codigo_patrimonio = p.codigo_neg
WHERE p.codigo_neg <> 1
"""

EXTRACT_BY_YEAR_SQL = f"""
SELECT * FROM ({WIDE_REPORT_SQL}) w WHERE fecha_corte BETWEEN DATE '{presets.HISTORY_START}' AND DATE '2025-12-31'
"""

NORMALIZED_REPORT_SQL = f"""
SELECT w.*, CAST(month(fecha_corte) AS INTEGER) AS mes, CAST(year(fecha_corte) AS INTEGER) AS anho,
    CAST(fecha_corte - DATE '1899-12-30' AS INTEGER) AS fecha_num,
    CAST(fecha_corte - DATE '1899-12-30' AS VARCHAR) || CAST(codigo_neg AS VARCHAR) AS key
FROM ({WIDE_REPORT_SQL}) w
"""

SELECT_REPORT_FACTS_SQL = f"""
SELECT t.fecha, f.ent_id, e.tipo_entidad, e.codigo_entidad, i.nivel4, i.nivel2, f.valor
FROM insumo_entidad f
JOIN insumos i ON i.inm_id = f.inm_id
JOIN tiempo t ON t.tie_id = f.tie_id
JOIN entidades e ON e.ent_id = f.ent_id
WHERE i.nivel1 = {presets.REPORT_FORMAT} AND i.tipo_informe = {presets.REPORT_TYPE}
"""

UNREGISTERED_REPORT_ROWS_SQL = f"""
SELECT p.fecha, p.tipo_entidad, p.codigo_entidad, p.nivel4, p.sbtipo_neg, p.codigo_neg
FROM ({PIVOT_REPORT_CELLS_SQL}) p
WHERE NOT EXISTS (
    SELECT 1 FROM patrimonios_autonomos n
    WHERE n.tipo_entidad = p.tipo_entidad AND n.codigo_entidad = p.codigo_entidad
      AND n.subtipo_patrimonio = p.sbtipo_neg AND n.codigo_patrimonio = p.codigo_neg)
"""

REGISTRY_SUBTYPE_MISMATCH_SQL = f"""
SELECT u.fecha, u.tipo_entidad, u.codigo_entidad, u.nivel4, u.sbtipo_neg,
    MIN(n.subtipo_patrimonio) AS subtipo_registro
FROM ({UNREGISTERED_REPORT_ROWS_SQL}) u
JOIN patrimonios_autonomos n
  ON n.tipo_entidad = u.tipo_entidad AND n.codigo_entidad = u.codigo_entidad
 AND n.codigo_patrimonio = u.codigo_neg AND n.subtipo_patrimonio <> u.sbtipo_neg
GROUP BY u.fecha, u.tipo_entidad, u.codigo_entidad, u.nivel4, u.sbtipo_neg
"""

REGISTRY_FAN_OUT_SQL = """
SELECT tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio,
    COUNT(*) AS filas,
    COUNT(DISTINCT (tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio, nombre_tipo_patrimonio,
                    estado, cerrado, fecha_hasta_trans)) AS variantes
FROM patrimonios_autonomos
GROUP BY tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio
HAVING COUNT(*) > 1
"""

REPEATED_FACT_CELLS_SQL = """
SELECT inm_id, tie_id, ent_id, COUNT(*) AS filas, COUNT(DISTINCT valor) AS valores,
    CAST(SUM(valor) AS DECIMAL(38,6)) AS suma
FROM insumo_entidad
GROUP BY inm_id, tie_id, ent_id
HAVING COUNT(*) > 1
"""

FUND_STATUS_LABELS_SQL = """
SELECT codigo_patrimonio, estado,
    CASE estado WHEN 1 THEN 'Activo' WHEN 2 THEN 'Liquidación' WHEN 3 THEN 'Inactivo' END AS descrip_estado,
    cerrado,
    CASE cerrado WHEN 0 THEN 'Activo' WHEN 1 THEN 'Cerrado' END AS descrip_cerrado,
    fecha_hasta_trans,
    CASE WHEN DATE '2025-12-31' <= fecha_hasta_trans OR fecha_hasta_trans IS NULL THEN 'Activo' ELSE 'Cerrado' END
        AS estado_real
FROM patrimonios_autonomos
"""

CLOSED_FUND_REPORTS_SQL = f"""
SELECT codigo_neg, fecha_hasta_trans, MIN(fecha_corte) AS primera, MAX(fecha_corte) AS ultima, COUNT(*) AS filas
FROM ({WIDE_REPORT_SQL}) w
WHERE estado_real = 'Cerrado'
GROUP BY codigo_neg, fecha_hasta_trans
"""

ENTITY_RENAMES_SQL = f"""
WITH renamed AS (
    SELECT * FROM entidades e
    WHERE (SELECT COUNT(DISTINCT ent_id) FROM entidades x
           WHERE x.tipo_entidad = e.tipo_entidad AND x.codigo_entidad = e.codigo_entidad) > 1),
facts AS (
    SELECT f.ent_id, min(t.fecha) AS primera, max(t.fecha) AS ultima, COUNT(*) AS hechos
    FROM insumo_entidad f JOIN insumos i ON i.inm_id = f.inm_id JOIN tiempo t ON t.tie_id = f.tie_id
    WHERE i.nivel1 = {presets.REPORT_FORMAT} AND i.tipo_informe = {presets.REPORT_TYPE}
    GROUP BY f.ent_id)
SELECT r.tipo_entidad, r.codigo_entidad, r.ent_id, r.nombre_entidad, f.primera, f.ultima,
    coalesce(f.hechos, 0) AS hechos
FROM renamed r LEFT JOIN facts f ON f.ent_id = r.ent_id
"""
