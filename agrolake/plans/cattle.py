"""Cattle (ganaderia): movements of individual animals between ranches.

One raw row moves one ear-tagged animal: NACIMIENTO, TRASLADO between ranches,
then VENTA, FAENA or MUERTE. ``establecimiento`` is the ranch after the move.
Besides the per-batch KPIs (where "animals" counts events that carry an id, not
distinct animals) the module answers where each animal is now, its ranch
history as validity intervals, weight gain, distinct counts, and two
traceability questions over the transfer network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import parse_event_time, parse_whole_int
from agrolake.operators import rules as R
from agrolake.operators.dedup import latest_per_key
from agrolake.operators.graph import connected_components, earliest_arrival
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.operators.sequence import next_time
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import blanks_to_null, read_landing

DOMAIN = "ganaderia"
RAW_COLUMNS = ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
               "animal_id", "categoria", "peso_kg", "origen", "destino", "establecimiento",
               "created_at")
# Movement types and animal categories as the landed data spells them.
MOVEMENTS = ("NACIMIENTO", "TRASLADO", "VENTA", "FAENA", "MUERTE")
CATEGORIES = ("Ternero", "Novillo", "Vaquillona", "Vaca", "Toro")
# Movements after which the animal has left the company.
EXITS = ("VENTA", "FAENA", "MUERTE")
BRONZE_COLUMNS = RAW_COLUMNS + ("execution_date",)
SILVER_COLUMNS = ("event_id", "animal_id", "event_ts", "tipo_movimiento", "categoria", "peso_kg",
                  "origen", "destino", "establecimiento", "execution_date")
# Default outbreak scenario: the ranch where it starts and when.
OUTBREAK_RANCH = "Estancia La Aguada"
OUTBREAK_START = "2025-07-01T00:00:00"


def bronze_rules() -> list[R.Rule]:
    return [
        R.not_null("event_id"), R.not_empty("animal_id"),
        R.in_set("tipo_movimiento", MOVEMENTS), R.in_set("categoria", CATEGORIES),
        R.positive("peso_kg"), R.valid_time("event_timestamp"),
    ]


def bronze_typed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("peso_kg", parse_whole_int("peso_kg"))


def bronze_rows(raw: DataFrame) -> DataFrame:
    return blanks_to_null(R.apply_rules(bronze_typed(raw), bronze_rules()).select(*BRONZE_COLUMNS))


def with_event_ts(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("event_ts", parse_event_time("event_timestamp"))


def silver_keep():
    """Silver's row condition over bronze rows with ``event_ts``."""
    return (F.col("event_id").isNotNull() & F.col("animal_id").isNotNull()
            & F.col("event_ts").isNotNull() & F.col("tipo_movimiento").isin(*MOVEMENTS))


def silver_count():
    """Silver rows among bronze rows with ``event_ts``, as an aggregate."""
    return F.count_if(F.coalesce(silver_keep(), F.lit(False)))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Rows with an id, an animal, a valid time and a known movement; category and weight are not rechecked."""
    return with_event_ts(bronze).filter(silver_keep()).select(*SILVER_COLUMNS)


def _kg():
    return F.col("peso_kg").cast("double")


def _weighed():
    return F.col("peso_kg").isNotNull()


TOTALS = Kpi("kpis_generales", (), (
    ("total_eventos", count_rows),
    ("total_animales", lambda: F.count("animal_id")),
    ("kg_totales", lambda: F.sum(_kg())),
    ("toneladas_totales", lambda: F.sum(_kg()) / F.lit(1000.0)),
    ("kg_promedio_evento", lambda: F.avg(_kg())),
), where=_weighed)
BY_MOVEMENT = Kpi("kpis_movimiento", ("tipo_movimiento",), (
    ("eventos", count_rows),
    ("kg_totales", lambda: F.sum(_kg())),
    ("kg_promedio", lambda: F.avg(_kg())),
), where=_weighed)
BY_CATEGORY = Kpi("kpis_categoria", ("categoria",), (
    ("animales", lambda: F.count("animal_id")),
    ("peso_promedio_kg", lambda: F.avg(_kg())),
    ("kg_totales", lambda: F.sum(_kg())),
), where=_weighed)
BY_ORIGIN = Kpi("kpis_origen", ("origen",), (
    ("eventos", count_rows),
    ("toneladas_totales", lambda: F.sum(_kg()) / F.lit(1000.0)),
), where=_weighed)
BY_DESTINATION = Kpi("kpis_destino", ("destino",), BY_ORIGIN.measures, where=_weighed)
BY_RANCH = Kpi("kpis_establecimiento", ("establecimiento",), (
    ("animales", lambda: F.count("animal_id")),
    ("peso_promedio_kg", lambda: F.avg(_kg())),
    ("toneladas_totales", lambda: F.sum(_kg()) / F.lit(1000.0)),
), where=_weighed)


def distinct_animals_by_ranch_rows(silver_all: DataFrame) -> DataFrame:
    return silver_all.groupBy("establecimiento").agg(
        F.count_distinct("animal_id").alias("animales_distintos"),
        F.count(F.lit(1)).alias("eventos"))


def approx_distinct_animals_by_ranch_rows(silver_all: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct animals per ranch (relative std. error ``rsd``).

    The sketch is built per map task and merged, so no task sees all ids of a
    ranch; repeated rows add nothing to a sketch.
    """
    return silver_all.groupBy("establecimiento").agg(
        F.approx_count_distinct("animal_id", rsd).cast("double").alias("animales_aprox"))


CURRENT_ORDER = ("event_ts", "event_id", "execution_date", "tipo_movimiento", "categoria",
                 "establecimiento", "destino", "origen")


def current_location_rows(silver_all: DataFrame) -> DataFrame:
    """Latest movement per animal: latest time, then greatest event id, then latest batch."""
    latest = latest_per_key(silver_all, ["animal_id"], list(CURRENT_ORDER),
                            ["event_ts", "tipo_movimiento", "categoria", "establecimiento", "destino"])
    return latest.select("animal_id", "event_ts", "tipo_movimiento", "categoria", "establecimiento",
                         "destino", (~F.col("tipo_movimiento").isin(*EXITS)).alias("activo"))


def ranch_inventory_rows(silver_all: DataFrame) -> DataFrame:
    """Animals currently at each ranch: the ranch of every animal whose latest movement
    leaves it in the company, with their count by category."""
    current = current_location_rows(silver_all).filter("activo")
    return current.groupBy("establecimiento").agg(
        F.count(F.lit(1)).alias("animales"),
        *[F.count_if(F.col("categoria") == c).alias(c.lower()) for c in CATEGORIES])


def movement_anomaly_rows(silver_all: DataFrame) -> DataFrame:
    """Animals whose movements cannot all be right: more than one birth, or any
    movement after their first sale, slaughter or death.

    Movements count once per (animal, time, type), so redelivered rows add
    nothing. The first exit per animal is an aggregate; joining it back is an
    equi-join whose skewed partitions adaptive execution splits, so no window
    has to hold all movements of one animal.
    """
    points = silver_all.select("animal_id", "event_ts", "tipo_movimiento").distinct()
    exits = points.filter(F.col("tipo_movimiento").isin(*EXITS)).groupBy("animal_id") \
        .agg(F.min("event_ts").alias("primera_salida"))
    per_animal = points.join(exits, "animal_id", "left").groupBy("animal_id").agg(
        F.count_if(F.col("tipo_movimiento") == "NACIMIENTO").alias("nacimientos"),
        F.max("primera_salida").alias("primera_salida"),
        F.count_if(F.col("event_ts") > F.col("primera_salida")).alias("movimientos_tras_salida"))
    return per_animal.filter((F.col("nacimientos") > 1) | (F.col("movimientos_tras_salida") > 0))


def weight_gain_rows(silver_all: DataFrame) -> DataFrame:
    """Gain per animal between its first and last weighed movement.

    First is the earliest time (ties: smallest event id), last the latest time
    (ties: greatest event id); both come from one aggregate per animal.
    """
    weighed = silver_all.filter(F.col("peso_kg").isNotNull())
    point = F.struct("event_ts", "event_id", "peso_kg")
    per_animal = weighed.groupBy("animal_id").agg(F.min(point).alias("a"), F.max(point).alias("z"))
    seconds = F.unix_micros(F.col("z.event_ts")) - F.unix_micros(F.col("a.event_ts"))
    dias = seconds.cast("double") / F.lit(86_400_000_000.0)
    return (per_animal.filter(F.col("z.event_ts") > F.col("a.event_ts"))
            .select("animal_id", F.col("a.peso_kg").alias("peso_inicial"),
                    F.col("z.peso_kg").alias("peso_final"), dias.alias("dias"))
            .withColumn("ganancia_diaria",
                        (F.col("peso_final") - F.col("peso_inicial")).cast("double") / F.col("dias")))


HISTORY_POINT_COLUMNS = ("animal_id", "event_ts", "event_id", "execution_date", "establecimiento",
                         "tipo_movimiento")


def history_points(silver: DataFrame) -> DataFrame:
    """One movement per (animal, time): greatest event id, then latest batch."""
    return latest_per_key(silver, ["animal_id", "event_ts"],
                          ["event_id", "execution_date", "establecimiento", "tipo_movimiento"],
                          ["event_id", "execution_date", "establecimiento", "tipo_movimiento"])


def intervals_from_points(points: DataFrame) -> DataFrame:
    """Validity intervals from kept movements: each lasts until the animal's next one."""
    with_end = next_time(points, ["animal_id"], "event_ts", "valid_to")
    return with_end.select("animal_id", F.col("event_ts").alias("valid_from"), "valid_to",
                           "establecimiento", "tipo_movimiento",
                           F.col("valid_to").isNull().alias("is_current"))


def history_scd2_rows(silver_all: DataFrame) -> DataFrame:
    """Ranch history as validity intervals, one per movement, the last one open.

    One row per (animal, time): greatest event id, then latest batch. The end of
    each interval is the animal's next movement time, found per day and then
    across days, so a heavily repeated id does not pile onto one task.
    """
    return intervals_from_points(history_points(silver_all))


def _transfers(silver_all: DataFrame) -> DataFrame:
    return silver_all.filter((F.col("tipo_movimiento") == "TRASLADO") & F.col("origen").isNotNull()
                             & F.col("destino").isNotNull())


def transfer_components_rows(silver_all: DataFrame) -> DataFrame:
    """Ranch networks linked by transfers (either direction), named by their smallest ranch."""
    pairs = _transfers(silver_all).select(F.col("origen").alias("src"), F.col("destino").alias("dst")) \
        .distinct()
    comps = connected_components(pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("establecimiento"), F.col("component").alias("componente"), "tamano")


def outbreak_trace_rows(silver_all: DataFrame, ranch: str, start: str) -> DataFrame:
    """Ranches reachable from ``ranch`` after ``start`` through later transfers, with first arrival."""
    links = _transfers(silver_all).filter(F.col("event_ts").isNotNull()) \
        .select(F.col("origen").alias("src"), F.col("destino").alias("dst"), F.col("event_ts").alias("ts"))
    reached = earliest_arrival(links, ranch, start)
    return reached.select(F.col("node").alias("establecimiento"),
                          F.col("arrival").alias("primer_contacto"))


# ---------------------------------------------------------------- jobs

def bronze_cattle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_cattle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_cattle(spark, tables_dir))


def cattle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), TOTALS)


def cattle_by_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), BY_MOVEMENT)


def cattle_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), BY_CATEGORY)


def cattle_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), BY_ORIGIN)


def cattle_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), BY_DESTINATION)


def cattle_by_ranch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_cattle(spark, tables_dir), BY_RANCH)


def cattle_distinct_animals_by_ranch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_animals_by_ranch_rows(silver_cattle(spark, tables_dir))


def approx_distinct_animals_by_ranch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_animals_by_ranch_rows(silver_cattle(spark, tables_dir))


def cattle_current_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_location_rows(silver_cattle(spark, tables_dir))


def cattle_ranch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranch_inventory_rows(silver_cattle(spark, tables_dir))


def cattle_movement_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_anomaly_rows(silver_cattle(spark, tables_dir))


def cattle_weight_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weight_gain_rows(silver_cattle(spark, tables_dir))


def cattle_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_scd2_rows(silver_cattle(spark, tables_dir))


def cattle_transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_components_rows(silver_cattle(spark, tables_dir))


def cattle_outbreak_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbreak_trace_rows(silver_cattle(spark, tables_dir), OUTBREAK_RANCH, OUTBREAK_START)


GOLD_TABLES = (TOTALS, BY_MOVEMENT, BY_CATEGORY, BY_ORIGIN, BY_DESTINATION, BY_RANCH)

# ---------------------------------------------------------------- the same results in DuckDB SQL

BRONZE_CATTLE_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({_sql.bronze('ganaderia')}) b"
SILVER_CATTLE_SQL = _sql.silver("ganaderia")
CATTLE_TOTALS_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, count(*) AS total_eventos, count(animal_id) AS total_animales,
       sum(CAST(peso_kg AS DOUBLE)) AS kg_totales, sum(CAST(peso_kg AS DOUBLE)) / 1000.0 AS toneladas_totales,
       avg(CAST(peso_kg AS DOUBLE)) AS kg_promedio_evento
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date""")
CATTLE_BY_MOVEMENT_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, tipo_movimiento, count(*) AS eventos, sum(CAST(peso_kg AS DOUBLE)) AS kg_totales,
       avg(CAST(peso_kg AS DOUBLE)) AS kg_promedio
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date, tipo_movimiento""")
CATTLE_BY_CATEGORY_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, categoria, count(animal_id) AS animales, avg(CAST(peso_kg AS DOUBLE)) AS peso_promedio_kg,
       sum(CAST(peso_kg AS DOUBLE)) AS kg_totales
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date, categoria""")
CATTLE_BY_ORIGIN_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, origen, count(*) AS eventos, sum(CAST(peso_kg AS DOUBLE)) / 1000.0 AS toneladas_totales
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date, origen""")
CATTLE_BY_DESTINATION_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, destino, count(*) AS eventos, sum(CAST(peso_kg AS DOUBLE)) / 1000.0 AS toneladas_totales
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date, destino""")
CATTLE_BY_RANCH_SQL = _sql.with_silver("ganaderia", """
SELECT execution_date, establecimiento, count(animal_id) AS animales,
       avg(CAST(peso_kg AS DOUBLE)) AS peso_promedio_kg, sum(CAST(peso_kg AS DOUBLE)) / 1000.0 AS toneladas_totales
FROM s WHERE peso_kg IS NOT NULL GROUP BY execution_date, establecimiento""")
CATTLE_DISTINCT_ANIMALS_BY_RANCH_SQL = _sql.with_silver("ganaderia", """
SELECT establecimiento, count(DISTINCT animal_id) AS animales_distintos, count(*) AS eventos
FROM s GROUP BY establecimiento""")
CATTLE_CURRENT_LOCATION_SQL = _sql.with_silver("ganaderia", """
SELECT animal_id, event_ts, tipo_movimiento, categoria, establecimiento, destino,
       tipo_movimiento NOT IN ('VENTA', 'FAENA', 'MUERTE') AS activo
FROM (SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY event_ts DESC, event_id DESC,
        execution_date DESC, tipo_movimiento DESC NULLS LAST, categoria DESC NULLS LAST,
        establecimiento DESC NULLS LAST, destino DESC NULLS LAST, origen DESC NULLS LAST) AS rn FROM s) x
WHERE rn = 1""")
CATTLE_WEIGHT_GAIN_SQL = _sql.with_silver("ganaderia", """
, f AS (SELECT animal_id, arg_min(peso_kg, (event_ts, event_id, peso_kg)) AS peso_inicial,
               min(event_ts) AS t0, arg_max(peso_kg, (event_ts, event_id, peso_kg)) AS peso_final,
               max(event_ts) AS t1
        FROM s WHERE peso_kg IS NOT NULL GROUP BY animal_id)
SELECT animal_id, peso_inicial, peso_final, epoch_us(t1 - t0) / 86400000000.0 AS dias,
       (peso_final - peso_inicial) / (epoch_us(t1 - t0) / 86400000000.0) AS ganancia_diaria
FROM f WHERE t1 > t0""")
CATTLE_HISTORY_SCD2_SQL = _sql.with_silver("ganaderia", """
, k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY animal_id, event_ts
          ORDER BY event_id DESC, execution_date DESC, establecimiento DESC NULLS LAST,
                   tipo_movimiento DESC NULLS LAST) AS rn FROM s) x WHERE rn = 1)
SELECT animal_id, event_ts AS valid_from,
       lead(event_ts) OVER (PARTITION BY animal_id ORDER BY event_ts) AS valid_to,
       establecimiento, tipo_movimiento,
       lead(event_ts) OVER (PARTITION BY animal_id ORDER BY event_ts) IS NULL AS is_current
FROM k""")
CATTLE_TRANSFER_COMPONENTS_SQL = _sql.with_silver("ganaderia", """
, e AS (SELECT DISTINCT origen AS a, destino AS b FROM s
        WHERE tipo_movimiento = 'TRASLADO' AND origen IS NOT NULL AND destino IS NOT NULL
        UNION SELECT DISTINCT destino, origen FROM s
        WHERE tipo_movimiento = 'TRASLADO' AND origen IS NOT NULL AND destino IS NOT NULL)
, r AS (WITH RECURSIVE walk(node, reach) USING KEY (node, reach) AS (
          SELECT DISTINCT a, a FROM e
          UNION SELECT walk.node, e.b FROM walk JOIN e ON walk.reach = e.a)
        SELECT node, min(reach) AS componente FROM walk GROUP BY node)
SELECT node AS establecimiento, componente, count(*) OVER (PARTITION BY componente) AS tamano FROM r""")
CATTLE_RANCH_INVENTORY_SQL = _sql.with_silver("ganaderia", """
, c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY event_ts DESC, event_id DESC,
          execution_date DESC, tipo_movimiento DESC NULLS LAST, categoria DESC NULLS LAST,
          establecimiento DESC NULLS LAST, destino DESC NULLS LAST, origen DESC NULLS LAST) AS rn FROM s) x
        WHERE rn = 1 AND tipo_movimiento NOT IN ('VENTA', 'FAENA', 'MUERTE'))
SELECT establecimiento, count(*) AS animales, count_if(categoria = 'Ternero') AS ternero,
       count_if(categoria = 'Novillo') AS novillo, count_if(categoria = 'Vaquillona') AS vaquillona,
       count_if(categoria = 'Vaca') AS vaca, count_if(categoria = 'Toro') AS toro
FROM c GROUP BY establecimiento""")
CATTLE_MOVEMENT_ANOMALIES_SQL = _sql.with_silver("ganaderia", """
, p AS (SELECT DISTINCT animal_id, event_ts, tipo_movimiento FROM s)
, e AS (SELECT animal_id, min(event_ts) AS primera_salida FROM p
        WHERE tipo_movimiento IN ('VENTA', 'FAENA', 'MUERTE') GROUP BY animal_id)
, a AS (SELECT p.animal_id, count_if(p.tipo_movimiento = 'NACIMIENTO') AS nacimientos,
               max(e.primera_salida) AS primera_salida,
               count_if(p.event_ts > e.primera_salida) AS movimientos_tras_salida
        FROM p LEFT JOIN e USING (animal_id) GROUP BY p.animal_id)
SELECT * FROM a WHERE nacimientos > 1 OR movimientos_tras_salida > 0""")
