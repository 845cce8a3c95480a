"""Grain (cereales): movements at storage plants.

One raw row is an INGRESO (field to plant) or EGRESO (plant to an outlet) with
a weight in kilograms. Bronze accepts the four cereals with their exact
spelling (``Maíz`` with a precomposed í), silver also requires a positive
weight. Totals add inbound and outbound together; the plant balance nets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions import parse_event_time, parse_whole_int, ratio, upper_trimmed
from agrolake.operators import rules as R
from agrolake.operators.dedup import distinct_ignoring
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import GRAIN_PLANTS, GRAIN_SILOS, blanks_to_null, read_landing, read_lookup

DOMAIN = "cereales"
RAW_COLUMNS = ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
               "cereal", "peso_kg", "origen", "destino", "planta_acopio", "created_at")
# Movement types and cereals as the landed data spells them.
MOVEMENTS = ("INGRESO", "EGRESO")
CEREALS = ("Soja", "Maíz", "Trigo", "Girasol")
BRONZE_COLUMNS = RAW_COLUMNS + ("execution_date",)
SILVER_COLUMNS = ("event_id", "event_ts", "tipo_movimiento", "cereal", "peso_kg", "origen",
                  "destino", "planta_acopio", "execution_date")


def bronze_rules() -> list[R.Rule]:
    return [
        R.not_null("event_id"), R.not_null("peso_kg", text=False), R.not_null("planta_acopio"),
        R.not_null("origen"), R.not_null("destino"),
        R.in_set("tipo_movimiento", MOVEMENTS), R.in_set("cereal", CEREALS),
        R.valid_time("event_timestamp"),
    ]


def bronze_typed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("peso_kg", parse_whole_int("peso_kg"))


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Valid rows; zero and negative weights still pass here."""
    return blanks_to_null(R.apply_rules(bronze_typed(raw), bronze_rules()).select(*BRONZE_COLUMNS))


def with_event_ts(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("event_ts", parse_event_time("event_timestamp"))


def silver_keep():
    """Silver's row condition over bronze rows with ``event_ts``; the weight must be positive."""
    return (F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()
            & F.col("tipo_movimiento").isin(*MOVEMENTS) & F.col("cereal").isin(*CEREALS)
            & (F.col("peso_kg") > 0))


def silver_count():
    """Silver rows among bronze rows with ``event_ts``, as an aggregate."""
    return F.count_if(F.coalesce(silver_keep(), F.lit(False)))


def silver_rows(bronze: DataFrame) -> DataFrame:
    return with_event_ts(bronze).filter(silver_keep()).select(*SILVER_COLUMNS)


def _tonnes():
    return F.sum("peso_kg") / F.lit(1000.0)


TOTALS = Kpi("resumen_general", (), (
    ("total_movimientos", count_rows),
    ("toneladas_totales", _tonnes),
    ("toneladas_promedio", lambda: F.avg("peso_kg") / F.lit(1000.0)),
))
BY_CEREAL = Kpi("por_cereal", ("cereal",), (
    ("movimientos", count_rows), ("toneladas_totales", _tonnes)))
BY_MOVEMENT = Kpi("por_movimiento", ("tipo_movimiento",), (
    ("cantidad_eventos", count_rows), ("toneladas_totales", _tonnes)))


def plant_balance_rows(silver_all: DataFrame) -> DataFrame:
    """Inbound minus outbound kilograms per plant and cereal; redeliveries count once."""
    rows = distinct_ignoring(silver_all, ["execution_date"])
    inbound = F.coalesce(F.sum(F.when(F.col("tipo_movimiento") == "INGRESO", F.col("peso_kg"))),
                         F.lit(0).cast("bigint"))
    outbound = F.coalesce(F.sum(F.when(F.col("tipo_movimiento") == "EGRESO", F.col("peso_kg"))),
                          F.lit(0).cast("bigint"))
    return (rows.groupBy("planta_acopio", "cereal")
            .agg(inbound.alias("ingreso_kg"), outbound.alias("egreso_kg"))
            .withColumn("saldo_kg", F.col("ingreso_kg") - F.col("egreso_kg")))


def plant_running_stock_rows(silver_all: DataFrame) -> DataFrame:
    """Daily net kilograms and running stock per plant and cereal (redeliveries once).

    Movements are summed per day first, so the running-sum window sees one row
    per day of each plant and cereal.
    """
    rows = distinct_ignoring(silver_all, ["execution_date"])
    signed = F.when(F.col("tipo_movimiento") == "INGRESO", F.col("peso_kg")) \
        .otherwise(-F.col("peso_kg")).cast("bigint")
    daily = (rows.withColumn("fecha", F.to_date("event_ts"))
             .groupBy("planta_acopio", "cereal", "fecha").agg(F.sum(signed).alias("neto_kg")))
    upto = Window.partitionBy("planta_acopio", "cereal").orderBy("fecha") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("stock_kg", F.sum("neto_kg").over(upto))


def capacity_use_rows(silver_all: DataFrame, plants: DataFrame, silos: DataFrame) -> DataFrame:
    """Daily net kilograms and running stock per plant, against what its silos hold.

    Plant names are compared in upper case without outer spaces. A city may have several
    facilities, and those several silos, so capacities are summed per city before they meet
    the stock. It is NULL where no silo of the city has a known capacity. Movements are summed
    per day first (redeliveries once), so the running sum sees one row per day of each plant.
    """
    signed = F.when(F.col("tipo_movimiento") == "INGRESO", F.col("peso_kg")) \
        .otherwise(-F.col("peso_kg")).cast("bigint")
    daily = (distinct_ignoring(silver_all, ["execution_date"])
             .groupBy(upper_trimmed("planta_acopio").alias("planta"), F.to_date("event_ts").alias("fecha"))
             .agg(F.sum(signed).alias("neto_kg")))
    upto = Window.partitionBy("planta").orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = daily.withColumn("stock_kg", F.sum("neto_kg").over(upto))
    facilities = plants.select("facility_id", upper_trimmed("city").alias("planta")).distinct()
    capacity = (silos.groupBy("facility_id").agg(F.sum("capacidad_toneladas").alias("t")).join(facilities, "facility_id")
                .groupBy("planta").agg(F.sum("t").alias("capacidad_toneladas")))
    usable = F.when(F.col("capacidad_toneladas") > 0, F.col("capacidad_toneladas"))
    return stock.join(capacity, "planta", "left").select(
        "planta", "fecha", "neto_kg", "stock_kg", "capacidad_toneladas",
        ratio(F.col("stock_kg") / F.lit(1000.0), usable).alias("uso"))


def cube_rows(silver_all: DataFrame) -> DataFrame:
    """Rollup by plant, cereal and movement type with subtotals and a grand total.

    The rows are first summed to the finest level (kilograms as exact integers),
    and the rollup's row expansion then runs over that small table rather than
    over every event.
    """
    finest = silver_all.groupBy("planta_acopio", "cereal", "tipo_movimiento").agg(
        F.count(F.lit(1)).alias("n"), F.sum("peso_kg").alias("kg"))
    keys = ("planta_acopio", "cereal", "tipo_movimiento")
    rolled = finest.rollup(*keys).agg(
        F.sum("n").alias("movimientos"), F.sum("kg").alias("kg"),
        *[F.grouping(k).alias(f"g_{k}") for k in keys])
    nivel = (F.lit(len(keys)) - sum(F.col(f"g_{k}") for k in keys)).cast("int")
    return rolled.select(nivel.alias("nivel"), *keys, "movimientos",
                         (F.col("kg") / F.lit(1000.0)).alias("toneladas"))


def by_province_rows(silver_all: DataFrame, plants: DataFrame) -> DataFrame:
    """Movements and tonnes per province of the storage plant and cereal.

    Events are summed per (plant, cereal) before the lookup join, so the join
    sees one row per plant and cereal whatever the event volume; plants match
    by exact city text and unmatched rows get a NULL province.
    """
    per_plant = silver_all.groupBy("planta_acopio", "cereal").agg(
        F.count(F.lit(1)).alias("n"), F.sum("peso_kg").alias("kg"))
    cities = plants.select(F.col("city").alias("planta_acopio"), "province")
    return (per_plant.join(cities, "planta_acopio", "left")
            .groupBy("province", "cereal")
            .agg(F.sum("n").alias("movimientos"), (F.sum("kg") / F.lit(1000.0)).alias("toneladas")))


# ---------------------------------------------------------------- jobs

def bronze_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_grain(spark, tables_dir))


def grain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_grain(spark, tables_dir), TOTALS)


def grain_by_cereal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_grain(spark, tables_dir), BY_CEREAL)


def grain_by_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_grain(spark, tables_dir), BY_MOVEMENT)


def grain_plant_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant_balance_rows(silver_grain(spark, tables_dir))


def grain_plant_running_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plant_running_stock_rows(silver_grain(spark, tables_dir))


def grain_plant_capacity_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity_use_rows(silver_grain(spark, tables_dir), read_lookup(spark, tables_dir, GRAIN_PLANTS),
                             read_lookup(spark, tables_dir, GRAIN_SILOS))


def grain_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube_rows(silver_grain(spark, tables_dir))


def grain_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_province_rows(silver_grain(spark, tables_dir),
                            read_lookup(spark, tables_dir, GRAIN_PLANTS))


GOLD_TABLES = (TOTALS, BY_CEREAL, BY_MOVEMENT)

# ---------------------------------------------------------------- the same results in DuckDB SQL

BRONZE_GRAIN_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({_sql.bronze('cereales')}) b"
SILVER_GRAIN_SQL = _sql.silver("cereales")
GRAIN_TOTALS_SQL = _sql.with_silver("cereales", """
SELECT execution_date, count(*) AS total_movimientos, sum(peso_kg) / 1000.0 AS toneladas_totales,
       avg(peso_kg) / 1000.0 AS toneladas_promedio FROM s GROUP BY execution_date""")
GRAIN_BY_CEREAL_SQL = _sql.with_silver("cereales", """
SELECT execution_date, cereal, count(*) AS movimientos, sum(peso_kg) / 1000.0 AS toneladas_totales
FROM s GROUP BY execution_date, cereal""")
GRAIN_BY_MOVEMENT_SQL = _sql.with_silver("cereales", """
SELECT execution_date, tipo_movimiento, count(*) AS cantidad_eventos, sum(peso_kg) / 1000.0 AS toneladas_totales
FROM s GROUP BY execution_date, tipo_movimiento""")
GRAIN_PLANT_BALANCE_SQL = _sql.with_silver("cereales", """
SELECT planta_acopio, cereal,
       CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'INGRESO' THEN peso_kg END), 0) AS BIGINT) AS ingreso_kg,
       CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'EGRESO' THEN peso_kg END), 0) AS BIGINT) AS egreso_kg,
       CAST(coalesce(sum(CASE WHEN tipo_movimiento = 'INGRESO' THEN peso_kg END), 0)
          - coalesce(sum(CASE WHEN tipo_movimiento = 'EGRESO' THEN peso_kg END), 0) AS BIGINT) AS saldo_kg
FROM (SELECT DISTINCT event_id, event_ts, tipo_movimiento, cereal, peso_kg, origen, destino, planta_acopio
      FROM s) d GROUP BY planta_acopio, cereal""")
GRAIN_CUBE_SQL = _sql.with_silver("cereales", """
SELECT CAST(3 - grouping(planta_acopio) - grouping(cereal) - grouping(tipo_movimiento) AS INTEGER) AS nivel,
       planta_acopio, cereal, tipo_movimiento, count(*) AS movimientos, sum(peso_kg) / 1000.0 AS toneladas
FROM s GROUP BY ROLLUP (planta_acopio, cereal, tipo_movimiento)""")
GRAIN_BY_PROVINCE_SQL = _sql.with_silver("cereales", """
SELECT p.province, s.cereal, count(*) AS movimientos, sum(s.peso_kg) / 1000.0 AS toneladas
FROM s LEFT JOIN plantas_acopio p ON s.planta_acopio = p.city GROUP BY p.province, s.cereal""")
GRAIN_PLANT_RUNNING_STOCK_SQL = _sql.with_silver("cereales", """
, d AS (SELECT DISTINCT event_id, event_ts, tipo_movimiento, cereal, peso_kg, origen, destino, planta_acopio FROM s)
, g AS (SELECT planta_acopio, cereal, CAST(event_ts AS DATE) AS fecha,
               sum(CASE WHEN tipo_movimiento = 'INGRESO' THEN peso_kg ELSE -peso_kg END) AS neto_kg
        FROM d GROUP BY 1, 2, 3)
SELECT planta_acopio, cereal, fecha, CAST(neto_kg AS BIGINT) AS neto_kg,
       CAST(sum(neto_kg) OVER (PARTITION BY planta_acopio, cereal ORDER BY fecha) AS BIGINT) AS stock_kg
FROM g""")
GRAIN_PLANT_CAPACITY_USE_SQL = _sql.with_silver("cereales", """
, d AS (SELECT DISTINCT event_id, event_ts, tipo_movimiento, cereal, peso_kg, origen, destino, planta_acopio FROM s)
, g AS (SELECT upper(trim(planta_acopio)) AS planta, CAST(event_ts AS DATE) AS fecha,
               sum(CASE WHEN tipo_movimiento = 'INGRESO' THEN peso_kg ELSE -peso_kg END) AS neto_kg
        FROM d GROUP BY 1, 2)
, r AS (SELECT planta, fecha, CAST(neto_kg AS BIGINT) AS neto_kg,
               CAST(sum(neto_kg) OVER (PARTITION BY planta ORDER BY fecha) AS BIGINT) AS stock_kg FROM g)
, c AS (SELECT r.*, (SELECT CAST(sum(capacidad_toneladas) AS BIGINT) FROM silos_acopio WHERE facility_id IN (
               SELECT facility_id FROM plantas_acopio WHERE upper(trim(city)) = r.planta)) AS capacidad_toneladas FROM r)
SELECT *, CASE WHEN capacidad_toneladas > 0 THEN stock_kg / 1000.0 / capacidad_toneladas END AS uso FROM c""")
