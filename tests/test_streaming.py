import os
import uuid

import pytest
from pyspark.sql import functions as F

from agrolake.plans import cattle, pipeline as P, stream_runs, supplies, trucks
from agrolake.sources import versioned
from agrolake.sources.landing import landing_schema, read_landing
from agrolake.sources.storage import Layout
from agrolake.streaming import jobs
from tests.sqlcheck import assert_same, duck, rows_of_spark


@pytest.fixture()
def layout(scratch):
    return Layout.under(os.path.join(scratch, "stream-" + uuid.uuid4().hex))


def _halves(raw):
    """The landing rows split into two invented, consecutive batch labels."""
    even = F.substring(F.coalesce("event_id", F.lit("0")), -1, 1).isin("0", "2", "4", "6", "8", "a", "c", "e")
    return (raw.filter(even).withColumn("execution_date", F.lit("2026-01-01")),
            raw.filter(~even).withColumn("execution_date", F.lit("2026-02-01")))


def test_bronze_stream_resumes_without_loss_or_repeats(spark, odd, layout):
    raw = read_landing(spark, odd, "camiones")
    first, second = _halves(raw)
    ckpt, out, bad = (os.path.join(layout.bronze, x) for x in ("ckpt", "out", "bad"))
    P.land_raw_batches(first, layout, "camiones", "test")
    jobs.bronze_trucks_stream(spark, layout, ckpt, out, bad)
    jobs.bronze_trucks_stream(spark, layout, ckpt, out, bad)       # restart with nothing new
    P.land_raw_batches(second, layout, "camiones", "test")
    jobs.bronze_trucks_stream(spark, layout, ckpt, out, bad)
    got = jobs.read_epochs(spark, out).select(*trucks.BRONZE_COLUMNS)
    want = trucks.bronze_rows(first.unionByName(second))
    assert rows_of_spark(got) == rows_of_spark(want)
    rejected = jobs.read_epochs(spark, bad)
    assert got.count() + rejected.count() == raw.count()
    assert rejected.filter(F.size("failed_rules") == 0).count() == 0


def test_location_stream_absorbs_out_of_order_batches(spark, odd, layout):
    raw = read_landing(spark, odd, "ganaderia")
    first, second = _halves(raw)
    ckpt, table = os.path.join(layout.silver, "ckpt"), os.path.join(layout.silver, "loc")
    P.land_raw_batches(second, layout, "ganaderia", "test")
    jobs.cattle_location_stream(spark, layout, ckpt, table)
    P.land_raw_batches(first, layout, "ganaderia", "test")
    jobs.cattle_location_stream(spark, layout, ckpt, table)
    got = versioned.read_current(spark, table).select(*jobs.LOCATION_COLUMNS)
    want = cattle.current_location_rows(cattle.silver_rows(cattle.bronze_rows(first.unionByName(second))))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_daily_stream_updates_late_days(spark, odd, layout):
    raw = read_landing(spark, odd, "insumos")
    first, second = _halves(raw)
    ckpt, table = os.path.join(layout.gold, "ckpt"), os.path.join(layout.gold, "daily")
    P.land_raw_batches(first, layout, "insumos", "test")
    jobs.supplies_daily_stream(spark, layout, ckpt, table)
    P.land_raw_batches(second, layout, "insumos", "test")
    jobs.supplies_daily_stream(spark, layout, ckpt, table)
    got = versioned.read_current(spark, table)
    silver = supplies.silver_rows(supplies.bronze_rows(first.unionByName(second)))
    want = silver.groupBy(F.to_date("event_ts").alias("fecha"), "sucursal").agg(
        F.count(F.lit(1)).alias("eventos"), F.sum("cantidad").alias("cantidad_total"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_daily_stream_keeps_its_small_state_in_few_partitions(spark, odd, layout):
    name, ckpt = "spark.sql.shuffle.partitions", os.path.join(layout.gold, "ckpt")
    usual = spark.conf.get(name)
    P.land_raw_batches(read_landing(spark, odd, "insumos").limit(50), layout, "insumos", "test")
    spark.conf.set(name, "40")
    try:
        jobs.supplies_daily_stream(spark, layout, ckpt, os.path.join(layout.gold, "daily"))
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, usual)
    assert len([n for n in os.listdir(os.path.join(ckpt, "state", "0")) if n.isdigit()]) == jobs.SMALL_STATE


@pytest.mark.parametrize("job,sql", [
    (stream_runs.stream_bronze_trucks, trucks.BRONZE_TRUCKS_SQL),
    (stream_runs.stream_supplies_daily, stream_runs.STREAM_SUPPLIES_DAILY_SQL),
    (stream_runs.stream_cattle_current_location, cattle.CATTLE_CURRENT_LOCATION_SQL),
], ids=["bronze_trucks", "supplies_daily", "cattle_location"])
def test_stream_jobs_match_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_a_long_history_takes_few_starts_in_date_order(spark, tmp_path, monkeypatch):
    # Made-up moves of three animals, one batch a day; every third one arrives after a later move.
    days = [f"2026-03-{d:02d}" for d in range(1, 15)]
    schema = landing_schema("ganaderia")
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    usual = {"unidad_negocio": "ganaderia", "tipo_evento": "movimiento", "tipo_movimiento": "TRASLADO", "categoria": "Vaca",
             "peso_kg": "400", "origen": "A", "destino": "B", "created_at": "2026-03-01T00:00:00"}
    rows = [usual | {"event_id": f"e{i}", "animal_id": f"a{i % 3}", "establecimiento": f"E{i}", "batch_id": i, "execution_date": day,
                     "event_timestamp": f"2026-02-{28 - i if i % 3 == 0 else i + 1:02d}T08:00:00"} for i, day in enumerate(days)]
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema).write.parquet(f"{tmp_path}/ganaderia_eventos.parquet")
    landed, land = [], P.land_raw_batches

    def spy(raw, *args):
        landed.append(sorted(r[0] for r in raw.select("execution_date").distinct().collect()))
        return land(raw, *args)

    monkeypatch.setattr(P, "land_raw_batches", spy)
    got = rows_of_spark(stream_runs.stream_cattle_current_location(spark, str(tmp_path)))
    assert len(got) == 3 and got == rows_of_spark(cattle.cattle_current_location(spark, str(tmp_path)))
    assert landed[0] == days[:1] and sum(landed, []) == days and len(landed) == stream_runs.LANDINGS
