"""Storage-backed jobs over the landing tables.

Each job lands the relevant landing table as raw CSV batches with manifests in
a fresh work layout (see ``pipeline.work_layout``), runs the layered batch steps
on those files exactly as a scheduled run would, and returns the resulting
table read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.plans import pipeline as P
from agrolake.session import in_parallel
from agrolake.plans import sqlparts as _sql
from agrolake.plans import trucks
from agrolake.plans.reports import manifest_validation
from agrolake.sources.landing import (
    DOMAINS, MANIFESTS, VET_TREATMENTS, blanks_to_null, raw_schema, read_landing, read_table,
)
from agrolake.sources.mixed_files import changed_columns, file_headers, read_by_header
from agrolake.sources.storage import read_batch, validate_date

log = logging.getLogger(__name__)

PRODUCER = "agrolake-landing"
RERUN_COLUMNS = ("event_id", "trip_id", "evento", "event_ts", "peso_kg", "created_at", "execution_date")


def _dates(df: DataFrame) -> list[str]:
    """Batch labels present in a table (one small row per batch)."""
    return sorted(r[0] for r in df.select("execution_date").distinct().collect() if r[0] is not None)


def land_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the supplies table as raw CSV batches, one folder and manifest per execution date."""
    layout = P.work_layout(spark)
    return P.land_raw_batches(read_landing(spark, tables_dir, "insumos"), layout, "insumos", PRODUCER)


GENERIC_COLUMNS = ("event_id", "event_timestamp", "unidad_negocio", "tipo_evento", "tipo_movimiento",
                   "insumo", "categoria", "cantidad", "unidad_medida", "origen", "destino", "sucursal",
                   "created_at") + P.LINEAGE


def bronze_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic ingest of every supplies batch whose declared manifest allows it, as text.

    Rows of batches without a valid manifest are refused before anything is written.
    """
    layout = P.work_layout(spark)
    target = f"{layout.bronze.rstrip('/')}/generic/insumos"
    return P.ingest_declared(read_landing(spark, tables_dir, "insumos"), read_table(spark, tables_dir, MANIFESTS),
                             layout, "insumos", target).select(*GENERIC_COLUMNS)


def rerun_trucks_batch(spark: SparkSession, tables_dir: str, execution_date: str | None = None) -> DataFrame:
    """Run bronze and silver twice for one truck batch (default: the latest) and return its silver rows."""
    if execution_date is not None:
        validate_date(execution_date)
    raw = read_landing(spark, tables_dir, "camiones")
    dates = _dates(raw)
    date = execution_date or dates[-1]
    layout = P.work_layout(spark)
    P.land_raw_batches(raw.filter(F.col("execution_date") == date), layout, "camiones", PRODUCER,
                       empty_dates=[] if date in dates else [date])
    for _ in range(2):
        P.run_bronze(spark, layout, "camiones", date)
        P.run_silver(spark, layout, "camiones", date)
    return P.read_silver(spark, layout, "camiones", date).select(*RERUN_COLUMNS)


def trucks_silver_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every truck batch, in date order, into the persistent history; return its content."""
    raw = read_landing(spark, tables_dir, "camiones")
    layout = P.work_layout(spark)
    P.land_raw_batches(raw, layout, "camiones", PRODUCER)
    table_dir = f"{layout.silver.rstrip('/')}/camiones_history"
    dates = _dates(raw)
    # Batches are cleaned independently and concurrently; merges then run in date order.
    in_parallel([lambda d=d: (P.run_bronze(spark, layout, "camiones", d),
                              P.run_silver(spark, layout, "camiones", d)) for d in dates])
    for date in dates:
        P.merge_trucks_batch(spark, table_dir, P.read_silver(spark, layout, "camiones", date))
    return P.read_merged_history(spark, table_dir).select(*trucks.MERGE_COLUMNS)


def domain_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each domain's latest batch from raw through bronze, silver and every gold table.

    Returns one row per domain with the batch run and its bronze and silver
    counts and the gold tables written.
    """
    layout = P.work_layout(spark)

    def one(domain):
        raw = read_landing(spark, tables_dir, domain)
        date = _dates(raw)[-1]
        P.land_raw_batches(raw.filter(F.col("execution_date") == date), layout, domain, PRODUCER)
        run = P.run_domain(spark, layout, domain, date)
        return (domain, date, run["bronze"]["total_rows"], run["bronze"]["valid_rows"],
                run["silver"]["silver_rows"], run["gold"])

    # The domains share nothing, so their runs go concurrently in one session.
    results = in_parallel([lambda d=d: one(d) for d in DOMAINS], 3)
    return spark.createDataFrame(results, "domain string, execution_date string, raw_rows bigint, "
                                          "bronze_rows bigint, silver_rows bigint, gold_tables array<string>")


def backfill_all_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every landed batch of all domains from raw to gold, and report each batch's outcome.

    Only rows of batches whose manifest allows the domain jobs to read them are landed; swine
    needs no manifest. ``estado`` is ``ok`` or names what stopped the batch: ``manifiesto`` (no
    row accepted), ``silver`` or ``gold`` (a layer without rows).
    """
    layout = P.work_layout(spark)
    allowed = manifest_validation(spark, tables_dir).filter("domain_ok").select("batch_id").persist()

    def land(domain):
        raw = read_landing(spark, tables_dir, domain)
        accepted = raw if domain == "cerdos" else raw.join(allowed, "batch_id", "left_semi")
        P.land_raw_batches(accepted, layout, domain, PRODUCER)
        # One row for each batch.
        return [(domain, r["execution_date"], r["n"], r["accepted"]) for r in
                raw.groupBy("execution_date").agg(F.count(F.lit(1)).alias("n"))
                .join(accepted.groupBy("execution_date").agg(F.count(F.lit(1)).alias("accepted")),
                      "execution_date", "left").collect()]

    landed = [batch for batches in in_parallel([lambda d=d: land(d) for d in DOMAINS], 3) for batch in batches]
    allowed.unpersist()
    outcomes = {(o["domain"], o["execution_date"]): o for o in
                P.run_batches(spark, layout, [(d, date) for d, date, _, accepted in landed if accepted])}
    states = {"manifest": "manifiesto"}
    none = {"bronze_rows": 0, "silver_rows": 0, "state": "manifest"}
    rows = []
    for domain, date, raw_rows, _ in landed:
        o = outcomes.get((domain, date), none)
        rows.append((domain, date, raw_rows, o["bronze_rows"], o["silver_rows"], states.get(o["state"], o["state"])))
    return spark.createDataFrame(rows, "domain string, execution_date string, raw_rows bigint, bronze_rows bigint, "
                                       "silver_rows bigint, estado string")


TRUCK_FILE_COLUMNS = (*trucks.RAW_COLUMNS, "remito")


def load_truck_files(spark: SparkSession, layout: P.Layout, dates: list[str]) -> DataFrame:
    """Load truck CSV files whose columns changed unannounced into one typed table, without shifting values.

    Missing and new columns are logged for each file. Nothing is rejected; unreadable weights
    and empty text become NULL. Only the batches of ``dates`` are replaced. Returns these
    batches, read through the table's declared schema.
    """
    root, target = layout.domain_dir("raw", "camiones"), layout.domain_dir("bronze", "camiones_archivos")
    headers = file_headers(spark, [layout.batch_dir("raw", "camiones", d) for d in dates])
    for file, (missing, new) in changed_columns(headers, trucks.RAW_COLUMNS).items():
        log.warning("%s lacks the columns %s and adds %s", file, missing, new)
    rows = trucks.bronze_typed(blanks_to_null(read_by_header(spark, root, headers, TRUCK_FILE_COLUMNS, P.CSV_OPTIONS)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target))
    types = ", ".join(f"`{c}` {'int' if c == 'peso_kg' else 'string'}" for c in [*TRUCK_FILE_COLUMNS, "date"])
    return (read_batch(spark, target, types).filter(F.col("date").isin(dates)).withColumnRenamed("date", "execution_date"))


def inferred_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types that Spark infers for every column of each domain's latest batch, loaded by the generic ingest."""
    layout = P.work_layout(spark)

    def one(domain):
        raw = read_landing(spark, tables_dir, domain)
        date = _dates(raw)[-1]
        P.land_raw_batches(raw.filter(F.col("execution_date") == date), layout, domain, PRODUCER)
        target = layout.batch_dir("bronze", f"{domain}_generic", date)
        loaded = P.ingest_generic(spark, layout, domain, date, target)["actual_rows"]
        return [(domain, date, name, kind, loaded) for name, kind in read_batch(spark, target).dtypes if name not in P.LINEAGE]

    rows = [row for part in in_parallel([lambda d=d: one(d) for d in DOMAINS], 3) for row in part]
    return spark.createDataFrame(rows, "domain string, execution_date string, columna string, tipo string, filas bigint")


def ingest_treatments(spark: SparkSession, layout: P.Layout, treatments: DataFrame) -> DataFrame:
    """Land treatments as JSON batches, one for each month, and load those batches into bronze.

    Returns the bronze rows of these batches. Every value keeps its type and content.
    """
    month = F.date_format(F.trunc("event_ts", "month"), "yyyy-MM-dd")
    landed = P.land_raw_batches(treatments.withColumn("execution_date", month), layout, "veterinaria", PRODUCER, fmt="json")
    dates = _dates(landed)
    targets = [layout.batch_dir("bronze", "veterinaria", date) for date in dates]
    in_parallel([lambda d=d, t=t: P.ingest_generic(spark, layout, "veterinaria", d, t) for d, t in zip(dates, targets)], 6)
    schema = f"{raw_schema('veterinaria')}, {', '.join(f'{c} string' for c in P.LINEAGE)}"
    return read_batch(spark, targets, schema) if targets else spark.createDataFrame([], schema)


def vet_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_treatments(spark, P.work_layout(spark), read_table(spark, tables_dir, VET_TREATMENTS))


# ---------------------------------------------------------------- the same results in DuckDB SQL

RERUN_TRUCKS_BATCH_SQL = (
    f"WITH s AS ({_sql.silver('camiones')}) "
    "SELECT event_id, trip_id, evento, event_ts, peso_kg, created_at, execution_date FROM s "
    "WHERE execution_date = (SELECT max(execution_date) FROM camiones_eventos)")
