"""Comparing the warehouse report (W, the left side) with the feed (F, the right side).

Count key: (cut-off date, fund code).  Row identity: count key plus entity type,
entity code and participation class, equal when both are null.  The audit
compares counts and identities, not measures: equal counts do not imply equal
data, which is why the identity-level results exist, and ``measure_differences``
goes one step further for identities that match one to one.

Two aggregations carry every result here:

* ``count_both_sides`` counts both sides per count key in one shuffle over the
  union of the two key projections (partial aggregation first, so a hot key
  is reduced map-side);
* ``identity_tally`` counts both sides per identity.  An identity with no rows on
  one side marks the other side's rows as unmatched, so the number of missing
  rows per key is known without joining any rows; rows are fetched only when
  the detail itself is wanted, with one semi join against the unmatched
  identities.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia import presets
from concilia.functions.dates import record_key
from concilia.functions.labels import classify_counts
from concilia.operators.aggregates import count_both_sides, identity_tally, key_tally
from concilia.operators.filters import add_verdict, flag_difference
from concilia.operators.joins import restore_rows, rows_for_keys
from concilia.plans.warehouse import (NORMALIZED_COLUMNS, NORMALIZED_REPORT_SQL, WIDE_REPORT_SQL, build_wide_report,
                                      normalize_report)
from concilia.sources.feed import TYPED_FEED_COLUMNS, feed_in_window, quarantined_feed, raw_in_window, typed_feed
from concilia.session import output_root, stored, window_folder
from concilia.sources.delimited import clear_output, write_delimited
from concilia.sources.tables import read_table

W_SIDE = presets.WAREHOUSE_SIDE
F_SIDE = presets.FEED_SIDE
OUT = presets.FEED_SIDE


# --- the two sides ----------------------------------------------------------------------------


def warehouse_side(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """W: the wide report over ``[start, end]``, with date parts, serial and key."""
    return normalize_report(build_wide_report(spark, data_dir, start, end))


def feed_side(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """F: the feed's accepted, typed records with cut-off date in ``[start, end]``."""
    return feed_in_window(typed_feed(raw_in_window(read_table(spark, data_dir, "feed_f523"), start, end)), start, end)


# --- operators over two sides -----------------------------------------------------------------


def reconcile_counts(left: DataFrame, right: DataFrame, left_cols=W_SIDE, right_cols=F_SIDE) -> DataFrame:
    """One row per count key on either side, with both counts, difference, flag, label and verdict.

    Absent counts are 0, so the verdict is one of 'sin Diferencia' and the two
    'mas registros' texts.
    """
    counts = count_both_sides(left, right, left_cols, right_cols, OUT)
    return label_counts(counts)


def label_counts(counts: DataFrame) -> DataFrame:
    """Reconciliation columns from per-key counts ``n_left`` and ``n_right``: key, counts, difference, labels."""
    named = counts.select(record_key(OUT.date, OUT.fund).alias("key"), F.col(OUT.date), F.col(OUT.fund),
                          F.col("n_left").alias("cantidad_teradata"),
                          F.col("n_right").alias("cantidad_datos_abiertos"))
    return add_verdict(flag_difference(named, "cantidad_teradata", "cantidad_datos_abiertos"),
                       "cantidad_teradata", "cantidad_datos_abiertos")


def classify_counts_raw(left: DataFrame, right: DataFrame, left_cols=W_SIDE, right_cols=F_SIDE) -> DataFrame:
    """Per count key, the counts before absent counts are filled (null) and the six-way verdict."""
    counts = count_both_sides(left, right, left_cols, right_cols, OUT)
    lc = F.when(F.col("n_left") > 0, F.col("n_left"))
    rc = F.when(F.col("n_right") > 0, F.col("n_right"))
    return counts.select(OUT.date, OUT.fund, lc.alias("cantidad_teradata"), rc.alias("cantidad_datos_abiertos"),
                         classify_counts(lc, rc).alias("observacion"))


def surplus_report(counts: DataFrame) -> DataFrame:
    """Keys where the warehouse holds more rows: date, both counts and difference (the fund is left out)."""
    return counts.where(F.col("diferencia") > 0).select(
        OUT.date, "cantidad_teradata", "cantidad_datos_abiertos", "diferencia")


def verdict_values(counts: DataFrame) -> DataFrame:
    """Distinct verdicts of a reconciliation with the number of keys carrying each."""
    return counts.groupBy("observacion").agg(F.count(F.lit(1)).alias("llaves"))


def side_totals(counts: DataFrame) -> DataFrame:
    """One row: rows per side, keys, and keys with a difference (0 when none)."""
    return counts.agg(
        F.coalesce(F.sum("cantidad_teradata"), F.lit(0)).cast("long").alias("filas_bodega"),
        F.coalesce(F.sum("cantidad_datos_abiertos"), F.lit(0)).cast("long").alias("filas_feed"),
        F.count(F.lit(1)).alias("llaves"),
        F.coalesce(F.sum("bool"), F.lit(0)).cast("long").alias("llaves_con_diferencia"),
    )


def yearly_side_totals(counts: DataFrame) -> DataFrame:
    """Per calendar year of the cut-off date: rows per side and keys with a difference."""
    return counts.groupBy(F.year(OUT.date).alias("anho")).agg(
        F.sum("cantidad_teradata").cast("long").alias("filas_bodega"),
        F.sum("cantidad_datos_abiertos").cast("long").alias("filas_feed"),
        F.sum("bool").cast("long").alias("llaves_con_diferencia"),
    )


def reconcile_counts_by_entity(left: DataFrame, right: DataFrame, left_cols=W_SIDE,
                               right_cols=F_SIDE) -> DataFrame:
    """Row counts of both sides per (cut-off date, entity type, entity code); nulls form their own key."""
    def side(df, cols, is_left):
        return df.select(F.col(cols.date).alias("fecha_corte"),
                         F.col(cols.entity_type).cast("int").alias("tipo_entidad"),
                         F.col(cols.entity_code).cast("int").alias("codigo_entidad"),
                         F.lit(is_left).alias("__left"))
    both = side(left, left_cols, True).unionByName(side(right, right_cols, False))
    return (both.groupBy("fecha_corte", "tipo_entidad", "codigo_entidad")
            .agg(F.count_if("__left").alias("cantidad_teradata"),
                 F.count_if(~F.col("__left")).alias("cantidad_datos_abiertos"))
            .withColumn("diferencia", F.col("cantidad_teradata") - F.col("cantidad_datos_abiertos")))


def tallies(left: DataFrame, right: DataFrame, left_cols=W_SIDE, right_cols=F_SIDE) -> tuple[DataFrame, DataFrame]:
    """(identity tally, key tally) of two sides."""
    ids = identity_tally(left, right, left_cols, right_cols, OUT)
    return ids, key_tally(ids, OUT)


def unmatched_identities(ids: DataFrame, keys: DataFrame, side: str, gated: bool) -> DataFrame:
    """Identities whose rows on ``side`` ('left' or 'right') have no partner on the other side.

    With ``gated`` only keys where that side holds more rows are searched, as the
    audit's missing-row files are defined; a key can then differ and yield no identity.
    """
    mine, other = ("n_left", "n_right") if side == "left" else ("n_right", "n_left")
    out = ids.where((F.col(mine) > 0) & (F.col(other) == 0))
    if gated:
        more = keys.where(F.col(mine) > F.col(other)).select(OUT.date, OUT.fund)
        out = out.join(more, [OUT.date, OUT.fund], "left_semi")
    return out.select(*OUT.identity)


def missing_rows(rows: DataFrame, cols, unmatched: DataFrame) -> DataFrame:
    """Rows of one side whose identity is among ``unmatched`` (each row once, repeats kept)."""
    pairs = list(zip(cols.identity, OUT.identity))
    return rows_for_keys(rows, unmatched, pairs, null_safe=True)


def missing_rows_fan_out(rows: DataFrame, cols, missing: DataFrame) -> DataFrame:
    """The fan-out drill-down: each unmatched row paired with every row of its (date, fund, class).

    Identity columns come from the unmatched row, the others from its partner,
    so m unmatched rows among k rows sharing (date, fund, class) give m * k rows.
    """
    on = [(cols.date, cols.date), (cols.fund, cols.fund), (cols.share_class, cols.share_class)]
    id_columns = [(c, c) for c in cols.identity]
    return restore_rows(missing.select(*cols.identity), rows, on, id_columns)


def offsetting_error_keys(keys: DataFrame) -> DataFrame:
    """Keys with equal, non-zero counts where some row on either side has no identity partner."""
    return (keys.where((F.col("n_left") == F.col("n_right")) & (F.col("n_left") > 0)
                       & ((F.col("left_unmatched") > 0) | (F.col("right_unmatched") > 0)))
            .select(OUT.date, OUT.fund, F.col("n_left").alias("cantidad"),
                    F.col("left_unmatched").alias("sin_par_bodega"),
                    F.col("right_unmatched").alias("sin_par_feed")))


# Warehouse measure columns and the feed fields holding the same figures, column 6 to 18.
MEASURE_PAIRS = list(zip(presets.WAREHOUSE_MEASURES, presets.FEED_MEASURES))

# Publication time given to feed records without one, so that they order before all others.
_EARLIEST_PUBLICATION = "0001-01-01 00:00:00"


def measure_differences(left: DataFrame, right: DataFrame, left_cols=W_SIDE, right_cols=F_SIDE) -> DataFrame:
    """Identities matched one to one whose figures differ, with the names of the differing measures.

    An identity is compared when the warehouse holds exactly one report row for
    it and the feed's latest publication of it (greatest publication time, a
    missing time counting as earliest) holds exactly one distinct set of
    measures; exact repeats and earlier re-publications do not make it
    ambiguous.  Measures are equal when both are null.

    Both sides are reduced to one row per identity by aggregation before they
    meet (partial aggregation first, so an identity with many records is
    reduced map-side), and the join is one to one: no row pairs are formed.
    """
    ident = OUT.identity
    measures = presets.FEED_MEASURES
    w = (left.select(*[F.col(a).alias(b) for a, b in zip(left_cols.identity, ident)],
                     *[F.col(wm).alias(fm) for wm, fm in MEASURE_PAIRS])
         .groupBy(*ident).agg(F.count(F.lit(1)).alias("__n"), *[F.min(m).alias(m) for m in measures])
         .where(F.col("__n") == 1)
         .select(*ident, F.struct(*measures).alias("__w")))
    # Per publication: the number of distinct measure sets, and (exact when there is one) its values.
    per_publication = (
        right.select(*[F.col(a).alias(b) for a, b in zip(right_cols.identity, ident)], "fecha_cargue", *measures)
        .groupBy(*ident, "fecha_cargue")
        .agg(F.count_distinct(F.struct(*measures)).alias("__k"), *[F.min(m).alias(m) for m in measures]))
    # The publication time is unique per identity here, so every column is taken from the same publication;
    # one max_by per column keeps the aggregation hash-based.
    order = F.coalesce(F.col("fecha_cargue"), F.lit(_EARLIEST_PUBLICATION).cast("timestamp"))
    latest = (per_publication.groupBy(*ident)
              .agg(*[F.max_by(c, order).alias(c) for c in ["fecha_cargue", "__k", *measures]])
              .where(F.col("__k") == 1)
              .select(*ident, F.col("fecha_cargue").alias("publicada"), F.struct(*measures).alias("__f")))
    on = [F.col(f"w.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ident]
    differing = F.concat_ws(",", *[F.when(~F.col(f"w.__w.{m}").eqNullSafe(F.col(f"f.__f.{m}")), F.lit(m))
                                   for m in measures])
    return (w.alias("w").join(latest.alias("f"), on, "inner")
            .select(*[F.col(f"w.{c}") for c in ident], F.col("f.publicada"), differing.alias("medidas_distintas"))
            .where(F.col("medidas_distintas") != ""))


# --- jobs over a folder of tables -------------------------------------------------------------


def _sides(spark, data_dir, start, end):
    return warehouse_side(spark, data_dir, start, end), feed_side(spark, data_dir, start, end)


def reconcile_counts_job(spark: SparkSession, data_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Counts per (cut-off date, fund) on both sides, classified."""
    return reconcile_counts(*_sides(spark, data_dir, start, end))


def surplus_report_job(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """The 'by date' rows: keys where the warehouse holds more rows than the feed.

    The pipe-separated file is written whenever any key differs, even when no key
    has a warehouse surplus (then it holds only the header).
    """
    counts = stored(reconcile_counts_job(spark, data_dir, start, end), "counts")
    surplus = surplus_report(counts)
    path = os.path.join(window_folder(spark, start, end, output_dir), "surplus_by_date")
    if counts.where(F.col("bool") == 1).isEmpty():
        clear_output(spark, path)
    else:
        write_delimited(surplus, path)
    return surplus


def classify_counts_raw_job(spark: SparkSession, data_dir: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Six-way verdict per key on the raw (unfilled) counts."""
    return classify_counts_raw(*_sides(spark, data_dir, start, end))


def verdict_values_job(spark: SparkSession, data_dir: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Distinct verdicts with their number of keys."""
    return verdict_values(reconcile_counts_job(spark, data_dir, start, end))


def side_totals_job(spark: SparkSession, data_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Ungrouped totals of one audit."""
    return side_totals(reconcile_counts_job(spark, data_dir, start, end))


def yearly_side_totals_job(spark: SparkSession, data_dir: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Per-year totals of the full-history audit."""
    return yearly_side_totals(reconcile_counts_job(spark, data_dir, start, end))


def count_by_key_warehouse(spark: SparkSession, data_dir: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Warehouse rows per (cut-off date, fund), duplicates included."""
    w = build_wide_report(spark, data_dir, start, end)
    return (w.groupBy("fecha_corte", "codigo_neg").agg(F.count(F.lit(1)).alias("cantidad"))
            .select(record_key("fecha_corte", "codigo_neg").alias("key"), "fecha_corte", "codigo_neg", "cantidad"))


def count_by_key_feed(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Feed records per (cut-off date, fund), exact repeats and re-publications included."""
    f = feed_side(spark, data_dir, start, end)
    return (f.groupBy("fecha_corte", "codigo_negocio").agg(F.count(F.lit(1)).alias("cantidad"))
            .select(record_key("fecha_corte", "codigo_negocio").alias("key"), "fecha_corte", "codigo_negocio",
                    "cantidad"))


def reconcile_counts_by_entity_job(spark: SparkSession, data_dir: str, start: str | None = None,
                                   end: str | None = None) -> DataFrame:
    """Counts per (cut-off date, managing entity) on both sides."""
    return reconcile_counts_by_entity(*_sides(spark, data_dir, start, end))


def offsetting_error_keys_job(spark: SparkSession, data_dir: str, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Keys whose counts agree although their rows differ."""
    _, keys = tallies(*_sides(spark, data_dir, start, end))
    return offsetting_error_keys(keys)


def measure_differences_job(spark: SparkSession, data_dir: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Report rows and feed records that pair up one to one but carry different figures."""
    return measure_differences(*_sides(spark, data_dir, start, end))


def _missing(spark, data_dir, start, end, side: str, gated: bool, fan_out: bool) -> DataFrame:
    w, f = _sides(spark, data_dir, start, end)
    ids, keys = tallies(w, f)
    unmatched = unmatched_identities(ids, keys, side, gated)
    rows, cols, columns = (w, W_SIDE, NORMALIZED_COLUMNS) if side == "left" else (f, F_SIDE, TYPED_FEED_COLUMNS)
    out = missing_rows(rows, cols, unmatched)
    if fan_out:
        out = missing_rows_fan_out(rows, cols, out)
    return out.select(*columns)


def _written_if_rows(spark, rows: DataFrame, start, end, output_dir, name: str) -> DataFrame:
    rows = stored(rows, name)
    write_delimited(rows, os.path.join(window_folder(spark, start, end, output_dir), name), skip_empty=True)
    return rows


def missing_from_warehouse(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Feed rows with no identity match in the warehouse, within keys where the feed has more rows.

    Also written pipe-separated, only when there are such rows.
    """
    rows = _missing(spark, data_dir, start, end, "right", gated=True, fan_out=False)
    return _written_if_rows(spark, rows, start, end, output_dir, "no_records_warehouse")


def missing_from_feed(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Warehouse rows with no identity match in the feed, within keys where the warehouse has more rows.

    Also written pipe-separated, only when there are such rows.
    """
    rows = _missing(spark, data_dir, start, end, "left", gated=True, fan_out=False)
    return _written_if_rows(spark, rows, start, end, output_dir, "no_records_feed")


def missing_from_warehouse_all_keys(spark: SparkSession, data_dir: str, start: str | None = None,
                                    end: str | None = None) -> DataFrame:
    """Every feed row with no identity match in the warehouse."""
    return _missing(spark, data_dir, start, end, "right", gated=False, fan_out=False)


def missing_from_feed_all_keys(spark: SparkSession, data_dir: str, start: str | None = None,
                               end: str | None = None) -> DataFrame:
    """Every warehouse row with no identity match in the feed."""
    return _missing(spark, data_dir, start, end, "left", gated=False, fan_out=False)


def missing_from_warehouse_fan_out(spark: SparkSession, data_dir: str, start: str | None = None,
                                   end: str | None = None) -> DataFrame:
    """Missing-from-warehouse rows in the fan-out layout: joined back on (date, fund, class) only."""
    return _missing(spark, data_dir, start, end, "right", gated=True, fan_out=True)


def missing_from_feed_fan_out(spark: SparkSession, data_dir: str, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Missing-from-feed rows in the fan-out layout: joined back on (date, fund, class) only."""
    return _missing(spark, data_dir, start, end, "left", gated=True, fan_out=True)


def feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                raw: DataFrame | None = None) -> DataFrame:
    """Types the feed, writes the typed table and the quarantine table, returns the typed table.

    ``raw`` gives the raw records directly, for example from the ``paged_feed``
    source (whose failed pages fail the read); by default they are read from
    ``data_dir``.  The source is read once, so accepted and rejected records add up.
    """
    raw = stored(raw if raw is not None else read_table(spark, data_dir, "feed_f523"), "feed")
    root = os.path.join(output_root(spark, output_dir), "tables")
    typed_feed(raw).write.mode("overwrite").parquet(os.path.join(root, "feed_typed"))
    quarantined_feed(raw).write.mode("overwrite").parquet(os.path.join(root, "feed_quarantine"))
    return spark.read.parquet(os.path.join(root, "feed_typed"))


def feed_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected raw feed records with the first failing field; also written as a table."""
    path = os.path.join(output_root(spark, output_dir), "tables", "feed_quarantine")
    quarantined_feed(read_table(spark, data_dir, "feed_f523")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) ------------------------------------------------------------------


def _int_sql(c: str, t: str = "INTEGER") -> str:
    d = f"TRY_CAST({c} AS DECIMAL(38,6))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {t}) END"


FEED_PARSED_SQL = {
    "fecha_corte": "coalesce(CAST(TRY_CAST(fecha_corte AS TIMESTAMP) AS DATE), "
                   "CAST(TRY_STRPTIME(fecha_corte, '%d/%m/%Y') AS DATE))",
    **{f: _int_sql(f) for f in presets.FEED_INT_FIELDS},
    **{f: _int_sql(f, "BIGINT") for f in presets.FEED_LONG_FIELDS},
    **{f: f for f in presets.FEED_TEXT_FIELDS},
    **{f: f"TRY_CAST({f} AS DECIMAL(38,6))" for f in presets.FEED_MEASURES},
    "fecha_cargue": "TRY_CAST(fecha_cargue AS TIMESTAMP)",
}


def _reason_sql() -> str:
    parts = []
    for f in presets.FEED_FIELDS:
        if f in presets.FEED_TEXT_FIELDS:
            continue
        if f in ("fecha_corte", "codigo_negocio"):
            parts.append(f"WHEN ({FEED_PARSED_SQL[f]}) IS NULL THEN '{f}'")
        else:
            parts.append(f"WHEN {f} IS NOT NULL AND ({FEED_PARSED_SQL[f]}) IS NULL THEN '{f}'")
    return "CASE " + " ".join(parts) + " END"


FEED_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT feed_f523.*, {_reason_sql()} AS motivo FROM feed_f523) WHERE motivo IS NOT NULL
"""

_FEED_TYPED_SELECT = ",\n    ".join(f"{FEED_PARSED_SQL[name]} AS {name}" for name in presets.FEED_FIELDS)

TYPED_FEED_SQL = f"""
SELECT t.*, CAST(month(fecha_corte) AS INTEGER) AS mes, CAST(year(fecha_corte) AS INTEGER) AS anho,
    CAST(fecha_corte - DATE '1899-12-30' AS INTEGER) AS fecha_num,
    CAST(fecha_corte - DATE '1899-12-30' AS VARCHAR) || CAST(codigo_negocio AS VARCHAR) AS key
FROM (SELECT {_FEED_TYPED_SELECT}
      FROM feed_f523 WHERE ({_reason_sql()}) IS NULL) t
"""

_COUNTS_SQL = f"""
SELECT coalesce(w.fecha_corte, f.fecha_corte) AS fecha_corte, coalesce(w.fund, f.fund) AS codigo_negocio,
    w.n AS nw, f.n AS nf
FROM (SELECT fecha_corte, codigo_neg AS fund, COUNT(*) AS n FROM ({NORMALIZED_REPORT_SQL}) GROUP BY ALL) w
FULL OUTER JOIN (SELECT fecha_corte, codigo_negocio AS fund, COUNT(*) AS n FROM ({TYPED_FEED_SQL}) GROUP BY ALL) f
  ON w.fecha_corte = f.fecha_corte AND w.fund = f.fund
"""

RECONCILE_COUNTS_SQL = f"""
SELECT CAST(fecha_corte - DATE '1899-12-30' AS VARCHAR) || CAST(codigo_negocio AS VARCHAR) AS key,
    fecha_corte, codigo_negocio,
    coalesce(nw, 0) AS cantidad_teradata, coalesce(nf, 0) AS cantidad_datos_abiertos,
    coalesce(nw, 0) - coalesce(nf, 0) AS diferencia,
    CAST(CASE WHEN coalesce(nw, 0) <> coalesce(nf, 0) THEN 1 ELSE 0 END AS INTEGER) AS bool,
    CASE WHEN coalesce(nw, 0) = coalesce(nf, 0) THEN 'Sin Diferencia' ELSE 'Diferencia' END AS validacion,
    CASE WHEN coalesce(nw, 0) = coalesce(nf, 0) THEN 'sin Diferencia'
         WHEN coalesce(nw, 0) > coalesce(nf, 0)
           THEN 'El campo cantidad_TeraData tiene mas registros que el cantidad_Datos_Abiertos'
         ELSE 'El campo cantidad_Datos_Abiertos tiene mas registros que el cantidad_TeraData' END AS observacion
FROM ({_COUNTS_SQL})
"""

CLASSIFY_COUNTS_RAW_SQL = f"""
SELECT fecha_corte, codigo_negocio, nw AS cantidad_teradata, nf AS cantidad_datos_abiertos,
    CASE WHEN nw IS NULL AND nf IS NOT NULL THEN 'Validar cantidad_TeraData'
         WHEN nw IS NOT NULL AND nf IS NULL THEN 'Validar cantidad_Datos_Abiertos'
         WHEN nw = nf THEN 'sin Diferencia'
         WHEN nw > nf THEN 'El campo cantidad_TeraData tiene mas registros que el cantidad_Datos_Abiertos'
         WHEN nw < nf THEN 'El campo cantidad_Datos_Abiertos tiene mas registros que el cantidad_TeraData'
         ELSE 'evaluar' END AS observacion
FROM ({_COUNTS_SQL})
"""

SURPLUS_REPORT_SQL = f"""
SELECT fecha_corte, cantidad_teradata, cantidad_datos_abiertos, diferencia
FROM ({RECONCILE_COUNTS_SQL}) WHERE diferencia > 0
"""

VERDICT_VALUES_SQL = f"""
SELECT observacion, COUNT(*) AS llaves FROM ({RECONCILE_COUNTS_SQL}) GROUP BY observacion
"""

SIDE_TOTALS_SQL = f"""
SELECT CAST(coalesce(SUM(cantidad_teradata), 0) AS BIGINT) AS filas_bodega,
    CAST(coalesce(SUM(cantidad_datos_abiertos), 0) AS BIGINT) AS filas_feed,
    COUNT(*) AS llaves, CAST(coalesce(SUM(bool), 0) AS BIGINT) AS llaves_con_diferencia
FROM ({RECONCILE_COUNTS_SQL})
"""

YEARLY_SIDE_TOTALS_SQL = f"""
SELECT CAST(year(fecha_corte) AS INTEGER) AS anho, CAST(SUM(cantidad_teradata) AS BIGINT) AS filas_bodega,
    CAST(SUM(cantidad_datos_abiertos) AS BIGINT) AS filas_feed, CAST(SUM(bool) AS BIGINT) AS llaves_con_diferencia
FROM ({RECONCILE_COUNTS_SQL}) GROUP BY 1
"""

COUNT_BY_KEY_WAREHOUSE_SQL = f"""
SELECT CAST(fecha_corte - DATE '1899-12-30' AS VARCHAR) || CAST(codigo_neg AS VARCHAR) AS key,
    fecha_corte, codigo_neg, COUNT(*) AS cantidad
FROM ({WIDE_REPORT_SQL}) GROUP BY fecha_corte, codigo_neg
"""

COUNT_BY_KEY_FEED_SQL = f"""
SELECT CAST(fecha_corte - DATE '1899-12-30' AS VARCHAR) || CAST(codigo_negocio AS VARCHAR) AS key,
    fecha_corte, codigo_negocio, COUNT(*) AS cantidad
FROM ({TYPED_FEED_SQL}) GROUP BY fecha_corte, codigo_negocio
"""

RECONCILE_COUNTS_BY_ENTITY_SQL = f"""
SELECT fecha_corte, tipo_entidad, codigo_entidad,
    COUNT(*) FILTER (WHERE is_left) AS cantidad_teradata,
    COUNT(*) FILTER (WHERE NOT is_left) AS cantidad_datos_abiertos,
    COUNT(*) FILTER (WHERE is_left) - COUNT(*) FILTER (WHERE NOT is_left) AS diferencia
FROM (SELECT fecha_corte, tipo_entidad, codigo_entidad, TRUE AS is_left FROM ({NORMALIZED_REPORT_SQL})
      UNION ALL
      SELECT fecha_corte, tipo_entidad, codigo_entidad, FALSE FROM ({TYPED_FEED_SQL}))
GROUP BY fecha_corte, tipo_entidad, codigo_entidad
"""

# Missing rows by a different method than the library: NOT EXISTS with IS NOT DISTINCT FROM.
_W_MATCHES_F = """EXISTS (SELECT 1 FROM feed_t f WHERE f.fecha_corte = w.fecha_corte
    AND f.codigo_negocio = w.codigo_neg AND f.tipo_entidad IS NOT DISTINCT FROM w.tipo_entidad
    AND f.codigo_entidad IS NOT DISTINCT FROM w.codigo_entidad
    AND f.tipo_participacion IS NOT DISTINCT FROM w.tipo_participa)"""
_F_MATCHES_W = """EXISTS (SELECT 1 FROM ware_t w WHERE f.fecha_corte = w.fecha_corte
    AND f.codigo_negocio = w.codigo_neg AND f.tipo_entidad IS NOT DISTINCT FROM w.tipo_entidad
    AND f.codigo_entidad IS NOT DISTINCT FROM w.codigo_entidad
    AND f.tipo_participacion IS NOT DISTINCT FROM w.tipo_participa)"""
_SIDES_CTE = f"""WITH ware_t AS ({NORMALIZED_REPORT_SQL}), feed_t AS ({TYPED_FEED_SQL}),
counts_t AS ({RECONCILE_COUNTS_SQL.replace(f"({NORMALIZED_REPORT_SQL})", "ware_t").replace(
    f"({TYPED_FEED_SQL})", "feed_t")})"""

MISSING_FROM_WAREHOUSE_SQL = f"""{_SIDES_CTE}
SELECT f.* FROM feed_t f
WHERE NOT {_F_MATCHES_W}
  AND EXISTS (SELECT 1 FROM counts_t c WHERE c.fecha_corte = f.fecha_corte
              AND c.codigo_negocio = f.codigo_negocio AND c.diferencia < 0)
"""

MISSING_FROM_FEED_SQL = f"""{_SIDES_CTE}
SELECT w.* FROM ware_t w
WHERE NOT {_W_MATCHES_F}
  AND EXISTS (SELECT 1 FROM counts_t c WHERE c.fecha_corte = w.fecha_corte
              AND c.codigo_negocio = w.codigo_neg AND c.diferencia > 0)
"""

MISSING_FROM_WAREHOUSE_ALL_KEYS_SQL = f"""{_SIDES_CTE}
SELECT f.* FROM feed_t f WHERE NOT {_F_MATCHES_W}
"""

MISSING_FROM_FEED_ALL_KEYS_SQL = f"""{_SIDES_CTE}
SELECT w.* FROM ware_t w WHERE NOT {_W_MATCHES_F}
"""

_FEED_NON_ID = [c for c in TYPED_FEED_COLUMNS if c not in presets.FEED_SIDE.identity]
_WARE_NON_ID = [c for c in NORMALIZED_COLUMNS if c not in presets.WAREHOUSE_SIDE.identity]


def _fan_out_sql(missing_sql: str, columns: list[str], side) -> str:
    ids = set(side.identity)
    sel = ", ".join(f"u.{c}" if c in ids else f"r.{c}" for c in columns)
    table = "feed_t" if side is presets.FEED_SIDE else "ware_t"
    return f"""{_SIDES_CTE}, unmatched_t AS ({missing_sql.replace(_SIDES_CTE, '')})
SELECT {sel} FROM unmatched_t u JOIN {table} r
  ON r.{side.date} = u.{side.date} AND r.{side.fund} = u.{side.fund}
 AND r.{side.share_class} IS NOT DISTINCT FROM u.{side.share_class}
"""


MISSING_FROM_WAREHOUSE_FAN_OUT_SQL = _fan_out_sql(MISSING_FROM_WAREHOUSE_SQL, TYPED_FEED_COLUMNS, presets.FEED_SIDE)
MISSING_FROM_FEED_FAN_OUT_SQL = _fan_out_sql(MISSING_FROM_FEED_SQL, NORMALIZED_COLUMNS, presets.WAREHOUSE_SIDE)

OFFSETTING_ERROR_KEYS_SQL = f"""{_SIDES_CTE},
w_un AS (SELECT fecha_corte, codigo_neg AS codigo_negocio, COUNT(*) AS n FROM ware_t w
         WHERE NOT {_W_MATCHES_F} GROUP BY ALL),
f_un AS (SELECT fecha_corte, codigo_negocio, COUNT(*) AS n FROM feed_t f
         WHERE NOT {_F_MATCHES_W} GROUP BY ALL)
SELECT c.fecha_corte, c.codigo_negocio, c.cantidad_teradata AS cantidad,
    coalesce(w_un.n, 0) AS sin_par_bodega, coalesce(f_un.n, 0) AS sin_par_feed
FROM counts_t c
LEFT JOIN w_un USING (fecha_corte, codigo_negocio)
LEFT JOIN f_un USING (fecha_corte, codigo_negocio)
WHERE c.diferencia = 0 AND c.cantidad_teradata > 0 AND (coalesce(w_un.n, 0) > 0 OR coalesce(f_un.n, 0) > 0)
"""

_MEASURES_SQL = ", ".join(presets.FEED_MEASURES)
_IDENTITY_SQL = "fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion"
_W_MEASURES_SQL = ", ".join(f"min({wm}) AS {fm}" for wm, fm in MEASURE_PAIRS)
_DIFFERING_SQL = ", ".join(f"CASE WHEN w.{m} IS DISTINCT FROM f.{m} THEN '{m}' END" for m in presets.FEED_MEASURES)
_SAME_IDENTITY_SQL = " AND ".join(f"w.{c} IS NOT DISTINCT FROM f.{c}" for c in presets.FEED_SIDE.identity)

MEASURE_DIFFERENCES_SQL = f"""
WITH w AS (
    SELECT fecha_corte, codigo_neg AS codigo_negocio, tipo_entidad, codigo_entidad,
        tipo_participa AS tipo_participacion, {_W_MEASURES_SQL}
    FROM ({NORMALIZED_REPORT_SQL})
    GROUP BY fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa HAVING COUNT(*) = 1),
records AS (SELECT DISTINCT {_IDENTITY_SQL}, fecha_cargue, {_MEASURES_SQL} FROM ({TYPED_FEED_SQL})),
latest AS (
    SELECT * FROM (SELECT *, max(fecha_cargue) OVER (PARTITION BY {_IDENTITY_SQL}) AS ultima FROM records)
    WHERE fecha_cargue IS NOT DISTINCT FROM ultima),
f AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY {_IDENTITY_SQL}) AS k FROM latest) WHERE k = 1)
SELECT * FROM (
    SELECT w.fecha_corte, w.codigo_negocio, w.tipo_entidad, w.codigo_entidad, w.tipo_participacion,
        f.fecha_cargue AS publicada, concat_ws(',', {_DIFFERING_SQL}) AS medidas_distintas
    FROM w JOIN f ON {_SAME_IDENTITY_SQL})
WHERE medidas_distintas <> ''
"""
