"""Trucks (camiones): milestones of freight trips.

One raw row is a milestone of a trip: VIAJE_INICIADO, CARGA, DESCARGA or
VIAJE_FINALIZADO. Weighed milestones are sometimes re-sent under a new event id
with the same trip, milestone and time, another weight and a later creation
time; silver keeps the newest record per (trip, milestone, time) within each
batch, and the merged history keeps the newest across batches.

The transported-weight KPI counts a load twice, at CARGA and at DESCARGA, as
the business defines it. One licence plate carries a large share of all rows,
so per-plate work is expressed as aggregates, which Spark combines inside each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import minutes_between, normalize_plate, parse_event_time, parse_whole_int
from agrolake.operators import rules as R
from agrolake.operators.dedup import latest_per_key
from agrolake.operators.kpis import Kpi, compute, count_rows
from agrolake.operators.sequence import next_rows, running_totals
from agrolake.plans import sqlparts as _sql
from agrolake.sources.landing import blanks_to_null, read_landing

DOMAIN = "camiones"
RAW_COLUMNS = ("event_id", "trip_id", "event_timestamp", "unidad_negocio", "tipo_evento",
               "evento", "patente", "origen", "destino", "peso_kg", "created_at")
# Trip milestones, in trip order.
MILESTONES = ("VIAJE_INICIADO", "CARGA", "DESCARGA", "VIAJE_FINALIZADO")
BRONZE_COLUMNS = RAW_COLUMNS + ("execution_date",)
SILVER_COLUMNS = RAW_COLUMNS + ("event_ts", "execution_date")
SILVER_KEY = ("execution_date", "trip_id", "evento", "event_ts")


def bronze_rules() -> list[R.Rule]:
    return [
        R.not_null("event_id"), R.not_null("trip_id"), R.not_null("patente"),
        R.not_null("origen"), R.not_null("destino"),
        R.in_set("evento", MILESTONES),
        R.valid_time("event_timestamp"),
    ]


def bronze_typed(raw: DataFrame) -> DataFrame:
    """Raw columns with the weight as an int; the weight itself is not checked."""
    return raw.withColumn("peso_kg", parse_whole_int("peso_kg"))


def bronze_rows(raw: DataFrame) -> DataFrame:
    return blanks_to_null(R.apply_rules(bronze_typed(raw), bronze_rules()).select(*BRONZE_COLUMNS))


def with_event_ts(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("event_ts", parse_event_time("event_timestamp"))


def silver_keep():
    """Silver's row condition over bronze rows with ``event_ts``, before deduplication."""
    return F.col("event_ts").isNotNull() & F.col("trip_id").isNotNull() & F.col("evento").isin(*MILESTONES)


def silver_count():
    """Silver rows among bronze rows with ``event_ts``, as an aggregate: one per kept
    (trip, milestone, time) key within the group (callers group by batch)."""
    return F.count_distinct(F.when(silver_keep(), F.struct("trip_id", "evento", "event_ts")))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Parsed time, then the newest record per (batch, trip, milestone, time).

    Newest is the greatest ``created_at`` compared as text (NULL loses); ties go
    to the greatest ``event_id`` and then to the remaining columns as text, so
    the choice is total and rerunning on the output changes nothing.
    """
    parsed = with_event_ts(bronze).filter(silver_keep())
    order = ["created_at", "event_id", "event_timestamp", "unidad_negocio", "tipo_evento",
             "patente", "origen", "destino", F.col("peso_kg").cast("string")]
    payload = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    latest = latest_per_key(parsed, SILVER_KEY, order, payload)
    return latest.select(*SILVER_COLUMNS)


TOTALS = Kpi("resumen_general", (), (
    ("total_eventos", count_rows),
    ("peso_total_kg_transportado", lambda: F.sum("peso_kg")),
))
BY_EVENT = Kpi("por_evento", ("evento",), (("count", count_rows),))


def _milestone(name: str, value):
    return F.max(F.when(F.col("evento") == name, value))


def _trips(silver_all: DataFrame) -> DataFrame:
    """One row per trip over all batches, with a presence flag per milestone.

    First the newest record per (trip, milestone); then one aggregate per trip
    picks each milestone's values with a conditional ``max`` (at most one row
    per milestone is left, so the max is that row's value).
    """
    newest = latest_per_key(
        silver_all, ["trip_id", "evento"],
        ["created_at", "event_id", "event_ts", "execution_date", "patente", "origen",
         "destino", F.col("peso_kg").cast("string")],
        ["event_ts", "patente", "origen", "destino", "peso_kg"])
    route = F.struct("patente", "origen", "destino")
    per_trip = newest.groupBy("trip_id").agg(
        _milestone("VIAJE_INICIADO", route).alias("r_start"),
        _milestone("CARGA", route).alias("r_load"),
        _milestone("VIAJE_INICIADO", F.col("event_ts")).alias("inicio"),
        _milestone("VIAJE_FINALIZADO", F.col("event_ts")).alias("fin"),
        _milestone("CARGA", F.col("peso_kg")).alias("peso_carga_kg"),
        _milestone("DESCARGA", F.col("peso_kg")).alias("peso_descarga_kg"),
        F.count(F.lit(1)).cast("int").alias("hitos"),
        *[F.max(F.col("evento") == m).alias(f"has_{m.lower()}") for m in MILESTONES],
    )
    r = F.coalesce(F.col("r_start"), F.col("r_load"))
    return per_trip.select(
        "trip_id", r.getField("patente").alias("patente"), r.getField("origen").alias("origen"),
        r.getField("destino").alias("destino"), "inicio", "fin",
        minutes_between("fin", "inicio").alias("duracion_min"),
        "peso_carga_kg", "peso_descarga_kg", "hitos", *[f"has_{m.lower()}" for m in MILESTONES])


TRIP_SUMMARY_COLUMNS = ("trip_id", "patente", "origen", "destino", "inicio", "fin", "duracion_min",
                        "peso_carga_kg", "peso_descarga_kg", "hitos")


def trip_summary_rows(silver_all: DataFrame) -> DataFrame:
    """One row per trip over all batches: start, end, duration, loaded and unloaded weight."""
    return _trips(silver_all).select(*TRIP_SUMMARY_COLUMNS)


def incomplete_trip_rows(silver_all: DataFrame) -> DataFrame:
    """Trips missing any of the four milestones, with the missing ones in trip order."""
    missing = F.array(*[F.when(~F.col(f"has_{m.lower()}"), F.lit(m)) for m in MILESTONES])
    return (_trips(silver_all).withColumn("faltantes", F.filter(missing, lambda x: x.isNotNull()))
            .filter(F.size("faltantes") > 0)
            .select("trip_id", "patente", "origen", "destino", "inicio", "hitos", "faltantes"))


def by_plate_rows(silver_all: DataFrame) -> DataFrame:
    """Trips, rows and loaded weight per normalized plate, over all batches."""
    return (silver_all.withColumn("patente", normalize_plate("patente"))
            .groupBy("patente").agg(
                F.count_distinct("trip_id").alias("viajes"),
                F.count(F.lit(1)).alias("eventos"),
                F.sum(F.when(F.col("evento") == "CARGA", F.col("peso_kg"))).alias("peso_kg_total")))


def load_mismatch_rows(summary: DataFrame) -> DataFrame:
    return (summary.filter(F.col("peso_carga_kg").isNotNull() & F.col("peso_descarga_kg").isNotNull()
                           & (F.col("peso_carga_kg") != F.col("peso_descarga_kg")))
            .select("trip_id", "patente", "peso_carga_kg", "peso_descarga_kg",
                    (F.col("peso_descarga_kg").cast("bigint") - F.col("peso_carga_kg").cast("bigint"))
                    .alias("diferencia_kg")))


def route_matrix_rows(summary: DataFrame) -> DataFrame:
    return summary.groupBy("origen", "destino").agg(
        F.count(F.lit(1)).alias("viajes"),
        (F.sum("peso_carga_kg") / F.lit(1000.0)).alias("toneladas_cargadas"),
        F.avg("duracion_min").alias("duracion_media_min"))


def fleet_utilization_rows(summary: DataFrame) -> DataFrame:
    """Trips started, loaded tonnes and hours on the road per truck and week.

    Plates are normalized (upper case, no spaces); a trip belongs to the week
    (starting Monday, UTC) of its VIAJE_INICIADO time, and trips without one are
    left out. Hours come from trips that also have a VIAJE_FINALIZADO.
    """
    started = summary.filter(F.col("inicio").isNotNull())
    return (started.withColumn("patente", normalize_plate("patente"))
            .withColumn("semana", F.to_date(F.date_trunc("week", "inicio")))
            .groupBy("patente", "semana")
            .agg(F.count(F.lit(1)).alias("viajes"),
                 (F.sum("peso_carga_kg") / F.lit(1000.0)).alias("toneladas_cargadas"),
                 (F.sum("duracion_min") / F.lit(60.0)).alias("horas_en_ruta")))


def double_booked_rows(summary: DataFrame) -> DataFrame:
    """Trips during which the same truck was on other trips too, with their number.

    Of a truck's other trips, those that start before this one ends overlap it, but for those
    that end by its start. So ordered starts and ends are counted, and no pairs of trips are
    formed. A trip that starts when another ends doesn't overlap it. Plates are compared in
    upper case without spaces; trips without a plate, a start or a later end are left out.
    """
    trips = (summary.select("trip_id", normalize_plate("patente").alias("patente"), "inicio", "fin")
             .filter((F.col("fin") > F.col("inicio")) & (F.col("patente") != "")))
    # At the same time, ends (0) come before starts (1).
    point = F.explode(F.array(
        F.struct(F.col("inicio").alias("ts"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("fin").alias("ts"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    points = trips.select("*", point.alias("p")).select(*trips.columns, "p.*", F.col("p.starts").alias("is_start"))
    counted = running_totals(points, ["patente"], ["ts", "is_start"], ["starts", "ends"])
    change = F.when(F.col("is_start") == 1, -F.col("ends")).otherwise(F.col("starts"))
    return (counted.groupBy(*trips.columns).agg((F.sum(change) - 1).alias("viajes_solapados"))
            .filter("viajes_solapados > 0"))


def empty_run_rows(summary: DataFrame) -> DataFrame:
    """Where trucks drive empty from one trip's end to their next trip's start, with the loads going the same way.

    Trips without a plate, a start, an origin or a destination are left out.
    """
    trips = (summary.withColumn("patente", normalize_plate("patente"))
             .filter((F.col("patente") != "") & F.col("inicio").isNotNull() & F.col("origen").isNotNull()
                     & F.col("destino").isNotNull()).select("patente", "inicio", "trip_id", "origen", "destino"))
    following = next_rows(trips, ["patente"], ["inicio", "trip_id"], ["origen"], "next")
    empty = (following.filter(F.col("destino") != F.col("next.origen"))
             .groupBy(F.col("destino").alias("desde"), F.col("next.origen").alias("hasta"))
             .agg(F.count(F.lit(1)).alias("vacios"), F.count_distinct("patente").alias("camiones")))
    loaded = trips.groupBy(F.col("origen").alias("desde"), F.col("destino").alias("hasta")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (empty.join(loaded, ["desde", "hasta"], "left")
            .select("desde", "hasta", "vacios", "camiones", F.coalesce("n", F.lit(0)).alias("viajes_cargados")))


def duration_quantile_rows(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of trip duration per origin.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups are summarized map-side; with accuracy 10,000 a returned value's rank
    is within 0.01% of n of the exact rank.
    """
    q = F.percentile_approx("duracion_min", [0.5, 0.95], accuracy)
    return (summary.filter(F.col("duracion_min").isNotNull())
            .groupBy("origen").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("origen", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


MERGE_KEY = ("trip_id", "evento", "event_ts")
MERGE_COLUMNS = ("trip_id", "evento", "event_ts", "event_id", "patente", "origen", "destino",
                 "peso_kg", "created_at", "execution_date")
MERGE_ORDER = ("created_at", "execution_date", "event_id", "patente", "origen", "destino")


def merged_history_rows(silver_all: DataFrame) -> DataFrame:
    """Final content of the merged truck history: newest record per key.

    Newest is the greatest ``created_at`` as text (NULL loses), then the later
    batch, then the greatest event id. Because this is a maximum over a total
    order, merging batches in any order, or a batch twice, gives the same table.
    """
    order = list(MERGE_ORDER) + [F.col("peso_kg").cast("string")]
    payload = [c for c in MERGE_COLUMNS if c not in MERGE_KEY]
    return latest_per_key(silver_all.select(*MERGE_COLUMNS), MERGE_KEY, order, payload) \
        .select(*MERGE_COLUMNS)


# ---------------------------------------------------------------- jobs

def bronze_trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(read_landing(spark, tables_dir, DOMAIN, blanks_as_null=False))


def silver_trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(bronze_trucks(spark, tables_dir))


def trucks_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_trucks(spark, tables_dir), TOTALS)


def trucks_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute(silver_trucks(spark, tables_dir), BY_EVENT)


def trucks_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_summary_rows(silver_trucks(spark, tables_dir))


def trucks_by_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_plate_rows(silver_trucks(spark, tables_dir))


def trucks_load_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_mismatch_rows(trucks_trip_summary(spark, tables_dir))


def trucks_route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_matrix_rows(trucks_trip_summary(spark, tables_dir))


def trucks_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_trip_rows(silver_trucks(spark, tables_dir))


def trucks_fleet_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_utilization_rows(trucks_trip_summary(spark, tables_dir))


def trucks_double_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_booked_rows(trucks_trip_summary(spark, tables_dir))


def trucks_empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_run_rows(trucks_trip_summary(spark, tables_dir))


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_quantile_rows(trucks_trip_summary(spark, tables_dir))


def trucks_merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_history_rows(silver_trucks(spark, tables_dir))


GOLD_TABLES = (TOTALS, BY_EVENT)

# ---------------------------------------------------------------- the same results in DuckDB SQL

BRONZE_TRUCKS_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({_sql.bronze('camiones')}) b"
SILVER_TRUCKS_SQL = _sql.silver("camiones")
TRUCKS_TOTALS_SQL = _sql.with_silver("camiones", """
SELECT execution_date, count(*) AS total_eventos, CAST(sum(peso_kg) AS BIGINT) AS peso_total_kg_transportado
FROM s GROUP BY execution_date""")
TRUCKS_BY_EVENT_SQL = _sql.with_silver("camiones", """
SELECT execution_date, evento, count(*) AS count FROM s GROUP BY execution_date, evento""")
_TRIP_SUMMARY = """
, k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, evento
          ORDER BY created_at DESC NULLS LAST, event_id DESC NULLS LAST, event_ts DESC NULLS LAST,
                   execution_date DESC NULLS LAST, patente DESC NULLS LAST, origen DESC NULLS LAST,
                   destino DESC NULLS LAST, CAST(peso_kg AS VARCHAR) DESC NULLS LAST) AS rn FROM s) x
        WHERE rn = 1)
, t AS (SELECT trip_id,
          max(CASE WHEN evento = 'VIAJE_INICIADO' THEN event_ts END) AS inicio,
          max(CASE WHEN evento = 'VIAJE_FINALIZADO' THEN event_ts END) AS fin,
          max(CASE WHEN evento = 'CARGA' THEN peso_kg END) AS peso_carga_kg,
          max(CASE WHEN evento = 'DESCARGA' THEN peso_kg END) AS peso_descarga_kg,
          CAST(count(*) AS INTEGER) AS hitos,
          bool_or(evento = 'VIAJE_INICIADO') AS has_start
        FROM k GROUP BY trip_id)
, summary AS (SELECT t.trip_id,
          CASE WHEN t.has_start THEN a.patente ELSE c.patente END AS patente,
          CASE WHEN t.has_start THEN a.origen ELSE c.origen END AS origen,
          CASE WHEN t.has_start THEN a.destino ELSE c.destino END AS destino,
          t.inicio, t.fin, epoch_us(t.fin - t.inicio) / 60000000.0 AS duracion_min,
          t.peso_carga_kg, t.peso_descarga_kg, t.hitos
        FROM t LEFT JOIN k a ON a.trip_id = t.trip_id AND a.evento = 'VIAJE_INICIADO'
               LEFT JOIN k c ON c.trip_id = t.trip_id AND c.evento = 'CARGA')
"""
TRUCKS_TRIP_SUMMARY_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + "SELECT * FROM summary")
TRUCKS_BY_PLATE_SQL = _sql.with_silver("camiones", """
SELECT upper(replace(patente, ' ', '')) AS patente, count(DISTINCT trip_id) AS viajes, count(*) AS eventos,
       CAST(sum(CASE WHEN evento = 'CARGA' THEN peso_kg END) AS BIGINT) AS peso_kg_total
FROM s GROUP BY 1""")
TRUCKS_LOAD_MISMATCH_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
SELECT trip_id, patente, peso_carga_kg, peso_descarga_kg,
       CAST(peso_descarga_kg AS BIGINT) - CAST(peso_carga_kg AS BIGINT) AS diferencia_kg
FROM summary WHERE peso_carga_kg IS NOT NULL AND peso_descarga_kg IS NOT NULL
  AND peso_carga_kg <> peso_descarga_kg""")
TRUCKS_ROUTE_MATRIX_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
SELECT origen, destino, count(*) AS viajes, sum(peso_carga_kg) / 1000.0 AS toneladas_cargadas,
       avg(duracion_min) AS duracion_media_min
FROM summary GROUP BY origen, destino""")
TRUCKS_MERGED_HISTORY_SQL = _sql.with_silver("camiones", """
SELECT trip_id, evento, event_ts, event_id, patente, origen, destino, peso_kg, created_at, execution_date
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, evento, event_ts
        ORDER BY created_at DESC NULLS LAST, execution_date DESC NULLS LAST, event_id DESC NULLS LAST,
                 patente DESC NULLS LAST, origen DESC NULLS LAST, destino DESC NULLS LAST,
                 CAST(peso_kg AS VARCHAR) DESC NULLS LAST) AS rn FROM s) x
WHERE rn = 1""")
TRUCKS_FLEET_UTILIZATION_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
SELECT upper(replace(patente, ' ', '')) AS patente, CAST(date_trunc('week', inicio) AS DATE) AS semana,
       count(*) AS viajes, sum(peso_carga_kg) / 1000.0 AS toneladas_cargadas,
       sum(duracion_min) / 60.0 AS horas_en_ruta
FROM summary WHERE inicio IS NOT NULL GROUP BY 1, 2""")
TRUCKS_DOUBLE_BOOKED_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
, v AS (SELECT trip_id, upper(replace(patente, ' ', '')) AS patente, inicio, fin FROM summary
        WHERE fin > inicio AND replace(patente, ' ', '') <> '')
SELECT a.trip_id, a.patente, a.inicio, a.fin, count(*) AS viajes_solapados
FROM v a JOIN v b ON a.patente = b.patente AND a.trip_id <> b.trip_id AND a.inicio < b.fin AND b.inicio < a.fin
GROUP BY ALL""")
TRUCKS_EMPTY_RUNS_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
, v AS (SELECT trip_id, upper(replace(patente, ' ', '')) AS patente, inicio, origen, destino FROM summary
        WHERE replace(patente, ' ', '') <> '' AND inicio IS NOT NULL AND origen IS NOT NULL AND destino IS NOT NULL)
, n AS (SELECT *, lead(origen) OVER (PARTITION BY patente ORDER BY inicio, trip_id) AS hasta FROM v)
SELECT destino AS desde, hasta, count(*) AS vacios, count(DISTINCT patente) AS camiones,
       (SELECT count(*) FROM v WHERE v.origen = n.destino AND v.destino = n.hasta) AS viajes_cargados
FROM n WHERE destino <> hasta GROUP BY destino, hasta""")
TRUCKS_INCOMPLETE_TRIPS_SQL = _sql.with_silver("camiones", _TRIP_SUMMARY + """
, present AS (SELECT trip_id, bool_or(evento = 'CARGA') AS has_carga, bool_or(evento = 'DESCARGA') AS has_descarga
              FROM k GROUP BY trip_id)
, m AS (SELECT summary.*, list_filter([
          CASE WHEN inicio IS NULL THEN 'VIAJE_INICIADO' END,
          CASE WHEN NOT has_carga THEN 'CARGA' END,
          CASE WHEN NOT has_descarga THEN 'DESCARGA' END,
          CASE WHEN fin IS NULL THEN 'VIAJE_FINALIZADO' END], lambda x: x IS NOT NULL) AS faltantes
        FROM summary JOIN present USING (trip_id))
SELECT trip_id, patente, origen, destino, inicio, hitos, faltantes FROM m WHERE len(faltantes) > 0""")
