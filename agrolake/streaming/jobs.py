"""Streaming ingest and upkeep jobs.

* ``bronze_trucks_stream``: landed truck batches through the bronze rules; valid
  rows to the bronze sink, rejected rows (with the rules they break) to a
  quarantine sink.
* ``supplies_daily_stream``: daily totals per branch, updated when late rows
  arrive; there is no watermark, so no valid row is dropped for being late, and
  the state is bounded by days times branches.
* ``cattle_location_stream``: each animal's latest movement, kept as the
  maximum of an ordered struct, so rows arriving out of event-time order are
  absorbed.

The aggregating jobs run in update mode and upsert the changed keys into a
versioned keyed table (``agrolake.sources.versioned``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators import rules as R
from agrolake.plans import cattle, supplies, trucks
from agrolake.plans.pipeline import CSV_OPTIONS
from agrolake.sources import versioned
from agrolake.sources.landing import LANDING_COLUMNS
from agrolake.sources.storage import Layout

PARTITIONS = "spark.sql.shuffle.partitions"
SMALL_STATE = 12  # partitions for a state of days times branches



def raw_stream(spark: SparkSession, layout: Layout, domain: str, max_files: int | None = None) -> DataFrame:
    """Raw CSV batches of a domain as a stream, with ``execution_date`` from the batch folder."""
    cols = ", ".join(f"`{c}` string" for c in LANDING_COLUMNS[domain])
    reader = spark.readStream.schema(f"{cols}, `date` string").options(**CSV_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.csv(layout.domain_dir("raw", domain))
    blanks = [F.expr(f"NULLIF(`{c}`, '')").alias(c) for c in LANDING_COLUMNS[domain]]
    return stream.select(*blanks, F.col("date").cast("string").alias("execution_date"))


def _start(query_builder, checkpoint: str):
    return query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _start_small_state(spark: SparkSession, query_builder, checkpoint: str):
    """Start a stream whose state stays small in few partitions; the session's own setting stays.

    Every micro-batch opens and commits each state partition, however few rows it holds. A
    stream copies the setting when it starts, and keeps that of its checkpoint after a stop.
    """
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(usual), SMALL_STATE))
    try:
        return _start(query_builder, checkpoint)
    finally:
        spark.conf.set(PARTITIONS, usual)


def _run(query_builder, checkpoint: str):
    return _finish(_start(query_builder, checkpoint))


def _finish(query):
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- bronze trucks

def bronze_trucks_stream(spark: SparkSession, layout: Layout, checkpoint: str, bronze_dir: str,
                         quarantine_dir: str, max_files: int | None = None):
    """Run the truck bronze stream over everything landed so far, then stop."""
    rules = trucks.bronze_rules()

    def write(batch: DataFrame, epoch: int) -> None:
        typed = trucks.bronze_typed(batch).withColumn("__valid", R.all_pass(rules)).persist()
        try:
            _replace_epoch(typed.filter("__valid").select(*trucks.BRONZE_COLUMNS), bronze_dir, epoch)
            _replace_epoch(typed.filter(~F.col("__valid")).select(
                *trucks.BRONZE_COLUMNS, R.failed_rules(rules).alias("failed_rules")), quarantine_dir, epoch)
        finally:
            typed.unpersist()

    stream = raw_stream(spark, layout, "camiones", max_files)
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def _replace_epoch(rows: DataFrame, folder: str, epoch: int) -> None:
    """Append a micro-batch under ``execution_date=D/epoch=N``, replacing only those folders.

    A micro-batch replayed after a failure rewrites exactly the folders it wrote
    the first time, so rows are never doubled; other batches are not touched.
    """
    (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("execution_date", "epoch").parquet(folder))


def read_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a foreachBatch sink wrote, with ``execution_date`` as text."""
    df = spark.read.option("basePath", folder).parquet(folder)
    return df.withColumn("execution_date", F.col("execution_date").cast("string")).drop("epoch")


# ---------------------------------------------------------------- supplies daily

DAILY_KEYS = ("fecha", "sucursal")


def supplies_daily_stream(spark: SparkSession, layout: Layout, checkpoint: str, table_dir: str,
                          max_files: int | None = None):
    raw = raw_stream(spark, layout, "insumos", max_files)
    silver = supplies.silver_rows(supplies.bronze_rows(raw))
    daily = (silver.withColumn("fecha", F.to_date("event_ts"))
             .groupBy(*DAILY_KEYS)
             .agg(F.count(F.lit(1)).alias("eventos"), F.sum("cantidad").alias("cantidad_total")))

    def write(batch: DataFrame, epoch: int) -> None:
        versioned.upsert(spark, table_dir, batch.select("fecha", "sucursal", "eventos", "cantidad_total"),
                         DAILY_KEYS, versioned.month("fecha"))

    return _finish(_start_small_state(spark, daily.writeStream.outputMode("update").foreachBatch(write), checkpoint))


# ---------------------------------------------------------------- cattle location

LOCATION_COLUMNS = ("animal_id", "event_ts", "tipo_movimiento", "categoria", "establecimiento", "destino",
                    "activo")


def cattle_location_stream(spark: SparkSession, layout: Layout, checkpoint: str, table_dir: str,
                           max_files: int | None = None):
    raw = raw_stream(spark, layout, "ganaderia", max_files)
    silver = cattle.silver_rows(cattle.bronze_rows(raw))
    latest = silver.groupBy("animal_id").agg(
        F.max(F.struct(*[F.col(c) for c in cattle.CURRENT_ORDER])).alias("m"))

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "animal_id", "m.event_ts", "m.tipo_movimiento", "m.categoria", "m.establecimiento", "m.destino",
            (~F.col("m.tipo_movimiento").isin(*cattle.EXITS)).alias("activo"))
        versioned.upsert(spark, table_dir, rows, ["animal_id"])

    return _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)
