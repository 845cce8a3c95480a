"""Swine (cerdos): stages of pig lots.

One raw row is a stage of a lot: NACIMIENTO, ALIMENTACION, SANIDAD, TRASLADO or
VENTA. Bronze lands every row as text, silver types the head count and average
weight and keeps rows where both are positive, gold reports production totals,
breakdowns and lot cycles.

The measures follow the business definitions as they stand: kilograms and
tonnes sum the per-head average weight without multiplying by head count;
"feed conversion" is summed feeding-stage weight over summed head count;
"mortality" is the head count on health-treatment events; a lot's cycle spans
its earliest and latest birth or sale event within one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import (
    days_between, parse_decimal_double, parse_event_time, parse_whole_int,
)
from agrolake.operators.dedup import distinct_ignoring
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.operators.quality import check_required_columns
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import blanks_to_null, read_landing

DOMAIN = "cerdos"
RAW_COLUMNS = ("event_id", "lote_id", "event_timestamp", "unidad_negocio", "tipo_evento",
               "evento", "granja", "cantidad_animales", "peso_promedio_kg", "destino",
               "created_at")
# Columns the bronze job requires to exist in a raw batch.
BRONZE_REQUIRED = ("event_id", "event_timestamp", "evento", "lote_id", "granja",
                   "cantidad_animales", "peso_promedio_kg", "destino")
# Lifecycle stages of a pig lot, in order.
STAGES = ("NACIMIENTO", "ALIMENTACION", "SANIDAD", "TRASLADO", "VENTA")
BRONZE_COLUMNS = RAW_COLUMNS + ("execution_date",)
SILVER_COLUMNS = ("event_id", "lote_id", "event_ts", "evento", "granja",
                  "cantidad_animales", "peso_promedio_kg", "destino", "execution_date")
CYCLE_REQUIRED = ("lote_id", "granja", "evento", "event_ts", "cantidad_animales")


# ---------------------------------------------------------------- transforms

def bronze_rules() -> list:
    """Swine bronze has no row rules: every landed row is kept."""
    return []


def bronze_typed(raw: DataFrame) -> DataFrame:
    return raw


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Every raw row, all columns as text, plus the batch label; no row rules."""
    check_required_columns(raw, BRONZE_REQUIRED)
    return blanks_to_null(raw.select(*BRONZE_COLUMNS))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Typed rows with a positive head count and a positive average weight.

    An invalid time gives a NULL ``event_ts`` and the row stays; ids and the
    stage are neither checked nor changed.
    """
    check_required_columns(bronze, ("cantidad_animales", "peso_promedio_kg"))
    typed = bronze.select(
        "event_id", "lote_id",
        parse_event_time("event_timestamp").alias("event_ts"),
        "evento", "granja",
        parse_whole_int("cantidad_animales").alias("cantidad_animales"),
        parse_decimal_double("peso_promedio_kg").alias("peso_promedio_kg"),
        "destino", "execution_date")
    return typed.filter((F.col("cantidad_animales") > 0) & (F.col("peso_promedio_kg") > 0))


def _n():
    return F.col("cantidad_animales")


def _kg():
    return F.col("peso_promedio_kg")


TOTALS = Kpi("kpis_produccion", (), (
    ("total_eventos", count_rows),
    ("animales_totales", lambda: F.sum(_n())),
    ("kg_totales", lambda: F.sum(_kg())),
    ("toneladas_totales", lambda: F.sum(_kg()) / F.lit(1000.0)),
    ("kg_promedio_evento", lambda: F.avg(_kg())),
))
BY_EVENT = Kpi("kpis_por_evento", ("evento",), (
    ("eventos", count_rows),
    ("animales", lambda: F.sum(_n())),
    ("toneladas", lambda: F.sum(_kg()) / F.lit(1000.0)),
))
BY_FARM = Kpi("kpis_por_granja", ("granja",), BY_EVENT.measures)
FARM_AVERAGES = Kpi("insights", ("granja",), (
    ("peso_promedio_kg", lambda: F.avg(_kg())),
    ("animales_promedio", lambda: F.avg(_n())),
))
FEED_CONVERSION = Kpi("feed_conversion", ("lote_id", "granja"), (
    ("animales", lambda: F.sum(_n())),
    ("kg_consumidos", lambda: F.sum(_kg())),
    ("feed_conversion_ratio", lambda: F.try_divide(F.sum(_kg()), F.sum(_n()).cast("double"))),
), where=lambda: F.col("evento") == F.lit("ALIMENTACION"))
MORTALITY = Kpi("mortandad", ("lote_id", "granja"), (
    ("animales_afectados", lambda: F.sum(_n())),
), where=lambda: F.col("evento") == F.lit("SANIDAD"))
CYCLE_BY_LOT = Kpi("ciclo_productivo/por_lote", ("lote_id",), (
    ("inicio_ciclo", lambda: F.min("event_ts")),
    ("fin_ciclo", lambda: F.max("event_ts")),
    ("dias_ciclo", lambda: days_between(F.max("event_ts"), F.min("event_ts"))),
    ("animales_lote", lambda: F.max(_n())),
), where=lambda: F.col("evento").isin("NACIMIENTO", "VENTA"),
    having=lambda: F.col("dias_ciclo").isNotNull() & (F.col("dias_ciclo") >= 0))
CYCLE_SUMMARY = Kpi("ciclo_productivo/resumen", (), (
    ("lotes_analizados", count_rows),
    ("dias_promedio_ciclo", lambda: F.avg("dias_ciclo")),
    ("animales_promedio_lote", lambda: F.avg("animales_lote")),
))


def cycle_by_lot_rows(silver: DataFrame) -> DataFrame:
    check_required_columns(silver, CYCLE_REQUIRED)
    return compute(silver, CYCLE_BY_LOT)


def cycle_history_rows(silver_all: DataFrame) -> DataFrame:
    """Birth-to-sale span per lot over all batches, each lot once.

    One aggregate per lot: earliest birth, and the latest sale packed with its
    head count so the largest count at that latest time comes out of the same
    ``max``. Redelivered rows cannot change a min or a max.
    """
    rows = silver_all.filter(F.col("lote_id").isNotNull() & F.col("event_ts").isNotNull()
                             & F.col("evento").isin("NACIMIENTO", "VENTA"))
    per_lot = rows.groupBy("lote_id").agg(
        F.min(F.when(F.col("evento") == "NACIMIENTO", F.col("event_ts"))).alias("nacimiento"),
        F.max(F.when(F.col("evento") == "VENTA",
                     F.struct(F.col("event_ts").alias("ts"), _n().alias("n")))).alias("sale"),
    )
    return (per_lot
            .filter(F.col("nacimiento").isNotNull() & F.col("sale").isNotNull()
                    & (F.col("sale.ts") >= F.col("nacimiento")))
            .select("lote_id", "nacimiento", F.col("sale.ts").alias("venta"),
                    days_between(F.col("sale.ts"), F.col("nacimiento")).alias("dias_ciclo"),
                    F.col("sale.n").alias("animales_vendidos")))


def liveweight_by_farm_rows(silver_all: DataFrame) -> DataFrame:
    """Live tonnes sold per farm: head count times average weight on each sale event."""
    sales = distinct_ignoring(silver_all.filter(F.col("evento") == "VENTA"), ["execution_date"])
    return sales.groupBy("granja").agg(
        F.count_distinct("lote_id").alias("lotes_vendidos"),
        F.sum(_n()).alias("animales_vendidos"),
        (F.sum(_n().cast("double") * _kg()) / F.lit(1000.0)).alias("toneladas_vivas"),
    )


def mortality_rate_rows(silver_all: DataFrame) -> DataFrame:
    """Deaths over head count per lot, where the drop in head count over the lot's life is its deaths.

    Several rows may share a lot's first or last time; the largest head count among them counts.
    Both ends come from one aggregate, so repeated rows change nothing.
    """
    micros = F.unix_micros("event_ts")
    lots = (silver_all.filter(F.col("lote_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy("lote_id").agg(F.max(F.struct(-micros, _n().alias("n"))).getField("n").alias("animales_inicio"),
                                    F.max(F.struct(micros, _n().alias("n"))).getField("n").alias("animales_fin")))
    return (lots.withColumn("muertes", F.greatest(F.col("animales_inicio") - F.col("animales_fin"), F.lit(0)))
            .withColumn("tasa_mortalidad", F.col("muertes") / F.col("animales_inicio")))


def stage_completeness_rows(silver_all: DataFrame) -> DataFrame:
    """Which of the five stages each lot has shown, over all batches.

    Each stage is a 0/1 flag maxed per lot, so the aggregate stays fixed-width
    and map-side partial even for a lot id that holds a large share of rows.
    """
    rows = silver_all.filter(F.col("lote_id").isNotNull())
    flags = [F.max(F.when(F.col("evento") == s, 1).otherwise(0)).alias(f"s{i}")
             for i, s in enumerate(STAGES)]
    per_lot = rows.groupBy("lote_id").agg(
        *flags,
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    seen = sum(F.col(f"s{i}") for i in range(len(STAGES)))
    return per_lot.select(
        "lote_id", seen.cast("int").alias("stages_seen"), "first_event_ts", "last_event_ts",
        (F.col(f"s{STAGES.index('VENTA')}") == 1).alias("has_venta"),
        (seen == len(STAGES)).alias("complete"))


# ---------------------------------------------------------------- jobs

def bronze_swine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_swine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_swine(spark, tables_dir))


def swine_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), TOTALS)


def swine_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), BY_EVENT)


def swine_by_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), BY_FARM)


def swine_farm_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), FARM_AVERAGES)


def swine_feed_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), FEED_CONVERSION)


def swine_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_swine(spark, tables_dir), MORTALITY)


def swine_cycle_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle_by_lot_rows(silver_swine(spark, tables_dir))


def swine_cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(swine_cycle_by_lot(spark, tables_dir), CYCLE_SUMMARY)


def swine_cycle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle_history_rows(silver_swine(spark, tables_dir))


def swine_liveweight_by_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liveweight_by_farm_rows(silver_swine(spark, tables_dir))


def swine_mortality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality_rate_rows(silver_swine(spark, tables_dir))


def swine_lot_stage_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_completeness_rows(silver_swine(spark, tables_dir))


GOLD_TABLES = (TOTALS, BY_EVENT, BY_FARM, FARM_AVERAGES, FEED_CONVERSION, MORTALITY)


# ---------------------------------------------------------------- the same results in DuckDB SQL


BRONZE_SWINE_SQL = (f"SELECT {', '.join(RAW_COLUMNS)}, execution_date "
                    f"FROM ({_sql.bronze('cerdos')}) b")
SILVER_SWINE_SQL = _sql.silver("cerdos")
SWINE_TOTALS_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, count(*) AS total_eventos, CAST(sum(cantidad_animales) AS BIGINT) AS animales_totales,
       sum(peso_promedio_kg) AS kg_totales, sum(peso_promedio_kg) / 1000.0 AS toneladas_totales,
       avg(peso_promedio_kg) AS kg_promedio_evento
FROM s GROUP BY execution_date""")
SWINE_BY_EVENT_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, evento, count(*) AS eventos, CAST(sum(cantidad_animales) AS BIGINT) AS animales,
       sum(peso_promedio_kg) / 1000.0 AS toneladas
FROM s GROUP BY execution_date, evento""")
SWINE_BY_FARM_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, granja, count(*) AS eventos, CAST(sum(cantidad_animales) AS BIGINT) AS animales,
       sum(peso_promedio_kg) / 1000.0 AS toneladas
FROM s GROUP BY execution_date, granja""")
SWINE_FARM_AVERAGES_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, granja, avg(peso_promedio_kg) AS peso_promedio_kg,
       avg(cantidad_animales) AS animales_promedio
FROM s GROUP BY execution_date, granja""")
SWINE_FEED_CONVERSION_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, lote_id, granja, CAST(sum(cantidad_animales) AS BIGINT) AS animales,
       sum(peso_promedio_kg) AS kg_consumidos,
       sum(peso_promedio_kg) / NULLIF(sum(cantidad_animales), 0) AS feed_conversion_ratio
FROM s WHERE evento = 'ALIMENTACION' GROUP BY execution_date, lote_id, granja""")
SWINE_MORTALITY_SQL = _sql.with_silver("cerdos", """
SELECT execution_date, lote_id, granja, CAST(sum(cantidad_animales) AS BIGINT) AS animales_afectados
FROM s WHERE evento = 'SANIDAD' GROUP BY execution_date, lote_id, granja""")
_CYCLE_BY_LOT = """
SELECT * FROM (
  SELECT execution_date, lote_id, min(event_ts) AS inicio_ciclo, max(event_ts) AS fin_ciclo,
         CAST(date_diff('day', CAST(min(event_ts) AS DATE), CAST(max(event_ts) AS DATE)) AS INTEGER) AS dias_ciclo,
         max(cantidad_animales) AS animales_lote
  FROM s WHERE evento IN ('NACIMIENTO', 'VENTA') GROUP BY execution_date, lote_id) c
WHERE dias_ciclo IS NOT NULL AND dias_ciclo >= 0"""
SWINE_CYCLE_BY_LOT_SQL = _sql.with_silver("cerdos", _CYCLE_BY_LOT)
SWINE_CYCLE_SUMMARY_SQL = _sql.with_silver("cerdos", f"""
SELECT execution_date, count(*) AS lotes_analizados, avg(dias_ciclo) AS dias_promedio_ciclo,
       avg(animales_lote) AS animales_promedio_lote
FROM ({_CYCLE_BY_LOT}) l GROUP BY execution_date""")
SWINE_CYCLE_HISTORY_SQL = _sql.with_silver("cerdos", """
, b AS (SELECT lote_id, min(event_ts) AS nacimiento FROM s
        WHERE lote_id IS NOT NULL AND event_ts IS NOT NULL AND evento = 'NACIMIENTO' GROUP BY lote_id)
, v AS (SELECT lote_id, max(event_ts) AS venta FROM s
        WHERE lote_id IS NOT NULL AND event_ts IS NOT NULL AND evento = 'VENTA' GROUP BY lote_id)
, n AS (SELECT s.lote_id, max(s.cantidad_animales) AS animales_vendidos FROM s JOIN v
        ON s.lote_id = v.lote_id AND s.event_ts = v.venta AND s.evento = 'VENTA' GROUP BY s.lote_id)
SELECT b.lote_id, b.nacimiento, v.venta,
       CAST(date_diff('day', CAST(b.nacimiento AS DATE), CAST(v.venta AS DATE)) AS INTEGER) AS dias_ciclo,
       n.animales_vendidos
FROM b JOIN v USING (lote_id) JOIN n USING (lote_id) WHERE v.venta >= b.nacimiento""")
SWINE_LIVEWEIGHT_BY_FARM_SQL = _sql.with_silver("cerdos", """
SELECT granja, count(DISTINCT lote_id) AS lotes_vendidos, CAST(sum(cantidad_animales) AS BIGINT) AS animales_vendidos,
       sum(cantidad_animales * peso_promedio_kg) / 1000.0 AS toneladas_vivas
FROM (SELECT DISTINCT event_id, lote_id, event_ts, evento, granja, cantidad_animales, peso_promedio_kg, destino
      FROM s WHERE evento = 'VENTA') d GROUP BY granja""")
SWINE_MORTALITY_RATE_SQL = _sql.with_silver("cerdos", """
, e AS (SELECT lote_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM s
        WHERE lote_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY lote_id)
, n AS (SELECT e.lote_id, max(CASE WHEN s.event_ts = first_ts THEN cantidad_animales END) AS animales_inicio,
               max(CASE WHEN s.event_ts = last_ts THEN cantidad_animales END) AS animales_fin
        FROM e JOIN s USING (lote_id) GROUP BY e.lote_id)
SELECT *, greatest(animales_inicio - animales_fin, 0) AS muertes,
       greatest(animales_inicio - animales_fin, 0) / animales_inicio AS tasa_mortalidad FROM n""")
SWINE_LOT_STAGE_COMPLETENESS_SQL = _sql.with_silver("cerdos", """
SELECT lote_id, CAST(count(DISTINCT CASE WHEN evento IN ('NACIMIENTO','ALIMENTACION','SANIDAD','TRASLADO','VENTA')
                                 THEN evento END) AS INTEGER) AS stages_seen,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       bool_or(coalesce(evento = 'VENTA', FALSE)) AS has_venta,
       count(DISTINCT CASE WHEN evento IN ('NACIMIENTO','ALIMENTACION','SANIDAD','TRASLADO','VENTA')
                      THEN evento END) = 5 AS complete
FROM s WHERE lote_id IS NOT NULL GROUP BY lote_id""")
