"""Streaming jobs over the landing tables.

Each job lands the domain's batches in execution-date order (so file modification
order follows batch order), runs the stream until it has consumed everything, and
returns the sink's content. The first batch comes alone, so the stream stops and
resumes from its checkpoint, as an interrupted deployment would. The others come in
a few runs of consecutive batches: a start of the stream costs as much for one
batch as for a hundred, and each one rewrites what its keys touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.plans import pipeline as P
from agrolake.plans import sqlparts as _sql
from agrolake.plans import trucks
from agrolake.sources import versioned
from agrolake.sources.landing import read_landing
from agrolake.streaming import jobs

PRODUCER = "agrolake-stream-landing"
LANDINGS = 4  # starts of a stream, however long the history is


def _land_in_order(spark, tables_dir, domain, layout, on_each):
    raw = read_landing(spark, tables_dir, domain)
    dates = sorted(r[0] for r in raw.select("execution_date").distinct().collect() if r[0] is not None)
    size = max(1, -(-(len(dates) - 1) // (LANDINGS - 1)))
    for run in [dates[:1], *(dates[i:i + size] for i in range(1, len(dates), size))]:
        if run:
            P.land_raw_batches(raw.filter(F.col("execution_date").between(run[0], run[-1])), layout, domain, PRODUCER)
            on_each()


def stream_bronze_trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = P.work_layout(spark)
    checkpoint = f"{layout.bronze}/_checkpoints/camiones"
    bronze_dir, quarantine_dir = f"{layout.bronze}/camiones_stream", f"{layout.bronze}/camiones_quarantine"
    _land_in_order(spark, tables_dir, "camiones", layout,
                   lambda: jobs.bronze_trucks_stream(spark, layout, checkpoint, bronze_dir, quarantine_dir))
    return jobs.read_epochs(spark, bronze_dir).select(*trucks.BRONZE_COLUMNS)


def stream_supplies_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = P.work_layout(spark)
    checkpoint = f"{layout.gold}/_checkpoints/insumos_daily"
    table = f"{layout.gold}/insumos/daily_by_branch"
    _land_in_order(spark, tables_dir, "insumos", layout,
                   lambda: jobs.supplies_daily_stream(spark, layout, checkpoint, table))
    return versioned.read_current(spark, table)


def stream_cattle_current_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = P.work_layout(spark)
    checkpoint = f"{layout.silver}/_checkpoints/ganaderia_location"
    table = f"{layout.silver}/ganaderia_location"
    _land_in_order(spark, tables_dir, "ganaderia", layout,
                   lambda: jobs.cattle_location_stream(spark, layout, checkpoint, table))
    return versioned.read_current(spark, table).select(*jobs.LOCATION_COLUMNS)


# ---------------------------------------------------------------- the same results in DuckDB SQL

STREAM_SUPPLIES_DAILY_SQL = _sql.with_silver("insumos", """
SELECT CAST(event_ts AS DATE) AS fecha, sucursal, count(*) AS eventos, CAST(sum(cantidad) AS BIGINT) AS cantidad_total
FROM s GROUP BY 1, 2""")
