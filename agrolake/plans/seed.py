"""Seed lots (semillero): stages of seed lots.

PRODUCCION, TRATAMIENTO, EMBOLSADO, VENTA and TRANSFERENCIA, with a bag count.
Bronze trims spaces and upper-cases stage and crop (per Unicode, so ``Maíz``
becomes ``MAÍZ``; a decomposed accent does not match). Seed KPIs cover the
whole history of batches without deduplication: a redelivered event counts
again and bags count at every stage; the "branch" is the destination when
there is one, so sales group under their buyer. The dedup and lot-balance
views count redeliveries once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import first_non_null, parse_event_time, parse_whole_int, upper_trimmed
from agrolake.operators import rules as R
from agrolake.operators.dedup import distinct_ignoring
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.operators.quality import check_required_columns
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import blanks_to_null, read_landing

DOMAIN = "semillero"
RAW_COLUMNS = ("event_id", "lote_id", "event_timestamp", "unidad_negocio", "tipo_evento", "evento",
               "cultivo", "cantidad_bolsas", "origen", "destino", "created_at")
# Normalized (upper-case) stages and crops accepted by bronze.
STAGES = ("PRODUCCION", "TRATAMIENTO", "EMBOLSADO", "VENTA", "TRANSFERENCIA")
CROPS = ("SOJA", "MAÍZ", "TRIGO", "GIRASOL")
BRONZE_COLUMNS = RAW_COLUMNS + ("execution_date",)
SILVER_COLUMNS = ("event_id", "event_ts", "evento", "cultivo", "cantidad_bolsas", "origen", "destino",
                  "lote_id", "execution_date")


def bronze_rules() -> list[R.Rule]:
    return [
        R.not_null("event_id"), R.not_null("lote_id"),
        R.in_set("evento", STAGES), R.in_set("cultivo", CROPS),
        R.positive("cantidad_bolsas"), R.valid_time("event_timestamp"),
    ]


def bronze_typed(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "evento": upper_trimmed("evento"),
        "cultivo": upper_trimmed("cultivo"),
        "cantidad_bolsas": parse_whole_int("cantidad_bolsas"),
    })


def bronze_rows(raw: DataFrame) -> DataFrame:
    return blanks_to_null(R.apply_rules(bronze_typed(raw), bronze_rules()).select(*BRONZE_COLUMNS))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Projection with a parsed time; no row is dropped."""
    return bronze.select(
        "event_id", parse_event_time("event_timestamp").alias("event_ts"), "evento", "cultivo",
        "cantidad_bolsas", "origen", "destino", "lote_id", "execution_date")


def _bags():
    return F.sum("cantidad_bolsas")


TOTALS = Kpi("kpi_general", (), (("eventos_totales", count_rows), ("bolsas_totales", _bags)))
_EVENTS_BAGS = (("eventos", count_rows), ("bolsas", _bags))
BY_EVENT = Kpi("kpi_por_evento", ("evento",), _EVENTS_BAGS)
BY_CROP = Kpi("kpi_por_cultivo", ("cultivo",), _EVENTS_BAGS)
BY_BRANCH = Kpi("kpi_por_sucursal", ("sucursal",), _EVENTS_BAGS)
MONTHLY = Kpi("kpi_temporal", ("anio", "mes"), _EVENTS_BAGS)


def history_input(silver_all: DataFrame) -> DataFrame:
    """All silver batches with the derived branch, year and month."""
    check_required_columns(silver_all, SILVER_COLUMNS[:-1])
    return silver_all.withColumns({
        "sucursal": first_non_null("destino", "origen"),
        "anio": F.year("event_ts"),
        "mes": F.month("event_ts"),
    })


def history_kpis(silver_all: DataFrame) -> dict[str, DataFrame]:
    rows = history_input(silver_all)
    return {k.table: compute(rows, k, per_batch=False) for k in (TOTALS, BY_EVENT, BY_CROP, BY_BRANCH, MONTHLY)}


def totals_dedup_rows(silver_all: DataFrame) -> DataFrame:
    rows = distinct_ignoring(silver_all, ["execution_date"])
    return rows.groupBy("evento").agg(count_rows().alias("eventos"), _bags().alias("bolsas"))


def lot_balance_rows(silver_all: DataFrame) -> DataFrame:
    """Bags produced, sold and transferred per lot; transfers stay in the company."""
    rows = distinct_ignoring(silver_all.filter(F.col("lote_id").isNotNull()), ["execution_date"])
    zero = F.lit(0).cast("bigint")

    def on(stage):
        return F.coalesce(F.sum(F.when(F.col("evento") == stage, F.col("cantidad_bolsas"))), zero)

    return (rows.groupBy("lote_id")
            .agg(on("PRODUCCION").alias("producidas"), on("VENTA").alias("vendidas"),
                 on("TRANSFERENCIA").alias("transferidas"))
            .withColumn("saldo", F.col("producidas") - F.col("vendidas")))


# ---------------------------------------------------------------- jobs

def bronze_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_seed(spark, tables_dir))


def _history(spark, tables_dir, kpi):
    return compute(history_input(silver_seed(spark, tables_dir)), kpi, per_batch=False)


def seed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, TOTALS)


def seed_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, BY_EVENT)


def seed_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, BY_CROP)


def seed_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, BY_BRANCH)


def seed_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, MONTHLY)


def seed_totals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_dedup_rows(silver_seed(spark, tables_dir))


def seed_lot_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lot_balance_rows(silver_seed(spark, tables_dir))


# ---------------------------------------------------------------- the same results in DuckDB SQL

BRONZE_SEED_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({_sql.bronze('semillero')}) b"
SILVER_SEED_SQL = _sql.silver("semillero")
SEED_TOTALS_SQL = _sql.with_silver("semillero", """
SELECT count(*) AS eventos_totales, CAST(sum(cantidad_bolsas) AS BIGINT) AS bolsas_totales FROM s""")


def _history_sql(key_expr: str, key: str) -> str:
    return _sql.with_silver("semillero", f"""
SELECT {key_expr} AS {key}, count(*) AS eventos, CAST(sum(cantidad_bolsas) AS BIGINT) AS bolsas
FROM s GROUP BY 1""")


SEED_BY_EVENT_SQL = _history_sql("evento", "evento")
SEED_BY_CROP_SQL = _history_sql("cultivo", "cultivo")
SEED_BY_BRANCH_SQL = _history_sql("coalesce(destino, origen)", "sucursal")
SEED_MONTHLY_SQL = _sql.with_silver("semillero", """
SELECT CAST(year(event_ts) AS INTEGER) AS anio, CAST(month(event_ts) AS INTEGER) AS mes, count(*) AS eventos,
       CAST(sum(cantidad_bolsas) AS BIGINT) AS bolsas FROM s GROUP BY 1, 2""")
SEED_TOTALS_DEDUP_SQL = _sql.with_silver("semillero", """
SELECT evento, count(*) AS eventos, CAST(sum(cantidad_bolsas) AS BIGINT) AS bolsas
FROM (SELECT DISTINCT event_id, event_ts, evento, cultivo, cantidad_bolsas, origen, destino, lote_id FROM s) d
GROUP BY evento""")
SEED_LOT_BALANCE_SQL = _sql.with_silver("semillero", """
SELECT lote_id,
  CAST(coalesce(sum(CASE WHEN evento = 'PRODUCCION' THEN cantidad_bolsas END), 0) AS BIGINT) AS producidas,
  CAST(coalesce(sum(CASE WHEN evento = 'VENTA' THEN cantidad_bolsas END), 0) AS BIGINT) AS vendidas,
  CAST(coalesce(sum(CASE WHEN evento = 'TRANSFERENCIA' THEN cantidad_bolsas END), 0) AS BIGINT) AS transferidas,
  CAST(coalesce(sum(CASE WHEN evento = 'PRODUCCION' THEN cantidad_bolsas END), 0)
     - coalesce(sum(CASE WHEN evento = 'VENTA' THEN cantidad_bolsas END), 0) AS BIGINT) AS saldo
FROM (SELECT DISTINCT event_id, event_ts, evento, cultivo, cantidad_bolsas, origen, destino, lote_id
      FROM s WHERE lote_id IS NOT NULL) d GROUP BY lote_id""")
